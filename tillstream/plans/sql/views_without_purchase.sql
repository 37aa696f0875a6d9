SELECT partitionid, sequencenumber, customerid, itemid, enqueuedtime AS view_time
FROM view_rows v
WHERE customerid IS NOT NULL AND itemid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM purchase_rows p
    WHERE p.customerid = v.customerid AND p.itemid = v.itemid
      AND p.enqueuedtime BETWEEN v.enqueuedtime AND v.enqueuedtime + INTERVAL 30 MINUTES)
