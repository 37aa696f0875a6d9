SELECT customerid, last_transaction, coalesce(counted, 0) AS transaction_rows, latest_transactiontime
FROM merged_customers
FULL JOIN (
    SELECT customerid, count(*) AS counted, max(transactiontime) AS latest_transactiontime
    FROM merged_transactions
    GROUP BY ALL
) USING (customerid)
