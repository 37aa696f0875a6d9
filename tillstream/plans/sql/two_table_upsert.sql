SELECT 'transaction_batch' AS table_name, transactionid, customerid, itemid, transactiontime FROM merged_transactions
UNION ALL
SELECT 'customer_last_transaction', NULL, customerid, NULL, last_transaction FROM merged_customers
