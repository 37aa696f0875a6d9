WITH times AS (
    SELECT customerid, enqueuedtime AS bought FROM purchase_rows
    UNION
    SELECT customerid, last_transaction FROM stored_last_transactions
)
SELECT partitionid, sequencenumber, v.customerid, itemid, enqueuedtime AS view_time, bought AS last_purchase
FROM view_rows v ASOF LEFT JOIN times t ON t.customerid = v.customerid AND enqueuedtime >= bought
