SELECT customerid, coalesce(expected, last_transaction) AS last_transaction
FROM stored_last_transactions
FULL JOIN (SELECT customerid, max(transactiontime) AS expected FROM stored_transactions GROUP BY ALL) USING (customerid)
WHERE customerid IS NOT NULL
