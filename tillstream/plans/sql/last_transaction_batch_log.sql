SELECT *, CASE WHEN previous_time IS NULL THEN 'insert'
               WHEN last_transaction > previous_time THEN 'forward'
               WHEN last_transaction = previous_time THEN 'same'
               ELSE 'backward' END AS movement
FROM (
    SELECT delivery_date AS batch_date, customerid,
           coalesce(lag(latest) OVER (PARTITION BY customerid ORDER BY delivery_date), stored.last_transaction)
               AS previous_time,
           latest AS last_transaction
    FROM (SELECT delivery_date, customerid, max(enqueuedtime) AS latest FROM purchase_rows GROUP BY ALL)
    LEFT JOIN stored_last_transactions AS stored USING (customerid)
    WHERE customerid IS NOT NULL
)
