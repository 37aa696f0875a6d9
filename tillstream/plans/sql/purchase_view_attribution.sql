SELECT p.partitionid, p.sequencenumber, p.customerid, p.itemid, p.enqueuedtime AS trans_time,
       count(v.enqueuedtime) AS prior_views, max(v.enqueuedtime) AS view_time,
       last(v.publisher ORDER BY v.enqueuedtime, v.partitionid, v.sequencenumber) AS view_publisher
FROM purchase_messages p
LEFT JOIN view_messages v
  ON v.customerid = p.customerid AND v.itemid = p.itemid
 AND epoch_us(p.enqueuedtime) - epoch_us(v.enqueuedtime) BETWEEN 0 AND 86400000000
WHERE p.customerid IS NOT NULL AND p.itemid IS NOT NULL
GROUP BY ALL
