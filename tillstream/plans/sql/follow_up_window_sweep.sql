WITH bought AS (SELECT * FROM purchase_messages WHERE customerid IS NOT NULL AND itemid IS NOT NULL),
gaps AS (
    SELECT (p.partitionid, p.sequencenumber) AS purchase, epoch_us(v.enqueuedtime) - epoch_us(p.enqueuedtime) AS gap
    FROM bought p JOIN view_messages v ON v.customerid = p.customerid AND v.itemid <> p.itemid
    WHERE gap BETWEEN 0 AND 1800000000
)
SELECT window_seconds, (SELECT count(*) FROM bought) AS purchases,
       count(DISTINCT purchase) AS followed_purchases, count(purchase) AS pairs
FROM (SELECT unnest([5, 15, 30, 60, 300, 1800]) AS window_seconds)
LEFT JOIN gaps ON gap <= window_seconds * 1000000
GROUP BY window_seconds
