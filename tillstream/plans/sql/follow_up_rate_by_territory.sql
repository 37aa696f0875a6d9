SELECT territory, utc_date AS sale_date, count(*) AS purchases, count(first_view) AS followed,
       count(first_view) / count(*) AS follow_rate
FROM (SELECT partitionid, sequencenumber, state, utc_date, min(view_time) AS first_view FROM follow_ups GROUP BY ALL)
JOIN named_territories USING (state)
GROUP BY ALL
