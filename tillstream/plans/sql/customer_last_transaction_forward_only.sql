SELECT customerid, max(last_transaction) AS last_transaction
FROM (SELECT * FROM stored_last_transactions UNION ALL SELECT customerid, enqueuedtime FROM purchase_rows)
WHERE customerid IS NOT NULL
GROUP BY ALL
