SELECT itemid, count(first_view) AS viewers, count(last_purchase) AS buyers,
       count(*) FILTER (last_purchase >= first_view) AS converted, converted / nullif(viewers, 0) AS conversion_rate
FROM (SELECT customerid, itemid, min(enqueuedtime) AS first_view FROM view_rows GROUP BY ALL)
FULL JOIN (SELECT customerid, itemid, max(enqueuedtime) AS last_purchase FROM purchase_rows GROUP BY ALL)
    USING (customerid, itemid)
WHERE customerid IS NOT NULL AND itemid IS NOT NULL
GROUP BY itemid
