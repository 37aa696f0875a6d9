SELECT CAST(wall_clock AS DATE) AS sale_date, coalesce(listed, 'No Territory') AS territory,
       count(*) AS transactions, count(DISTINCT customerid) AS customers, sum(totalsaleamount) AS total_sales
FROM last_messages
LEFT JOIN (SELECT state, min(territory) AS listed FROM territories_with_gaps GROUP BY ALL) USING (state)
GROUP BY ALL
