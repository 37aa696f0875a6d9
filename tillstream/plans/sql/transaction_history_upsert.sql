SELECT transactionid, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
       customerid, itemid, state, totalsaleamount,
       enqueuedtime AS valid_from, lead(enqueuedtime) OVER in_order AS valid_to
FROM (
    SELECT * FROM purchase_messages
    WHERE transactionid IS NOT NULL
    QUALIFY (customerid, itemid, state, totalsaleamount) IS DISTINCT FROM
        lag((customerid, itemid, state, totalsaleamount))
            OVER (PARTITION BY transactionid ORDER BY enqueuedtime, partitionid, sequencenumber)
)
WINDOW in_order AS (PARTITION BY transactionid ORDER BY enqueuedtime, partitionid, sequencenumber)
