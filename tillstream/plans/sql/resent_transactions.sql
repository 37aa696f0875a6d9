SELECT transactionid, count(*) AS messages,
       count(DISTINCT (customerid, itemid, state, totalsaleamount)) AS versions,
       min(enqueuedtime) AS first_time, max(enqueuedtime) AS last_time,
       max(totalsaleamount) FILTER (from_end = 1) AS final_amount,
       coalesce(sum(totalsaleamount) FILTER (from_end > 1), 0) AS superseded_amount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transactionid ORDER BY enqueuedtime DESC, partitionid DESC, sequencenumber DESC) AS from_end
    FROM purchase_messages
    WHERE transactionid IS NOT NULL
)
GROUP BY transactionid
HAVING messages > 1
