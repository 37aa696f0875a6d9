SELECT customerid, expected_time, last_transaction AS recorded_time,
       CASE WHEN last_transaction IS NULL THEN 'missing' WHEN expected_time IS NULL THEN 'orphan'
            WHEN last_transaction < expected_time THEN 'behind' ELSE 'ahead' END AS finding
FROM (SELECT customerid, max(transactiontime) AS expected_time FROM stored_transactions GROUP BY ALL)
FULL JOIN stored_last_transactions USING (customerid)
WHERE customerid IS NOT NULL AND expected_time IS DISTINCT FROM last_transaction
