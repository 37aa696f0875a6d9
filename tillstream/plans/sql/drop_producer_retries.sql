SELECT partitionid, sequencenumber, enqueuedtime, transactionid, customerid, totalsaleamount
FROM purchase_messages
QUALIFY transactionid IS NULL OR coalesce(
    enqueuedtime - lag(enqueuedtime) OVER (PARTITION BY body ORDER BY enqueuedtime, partitionid, sequencenumber)
        > INTERVAL 10 MINUTES,
    true)
