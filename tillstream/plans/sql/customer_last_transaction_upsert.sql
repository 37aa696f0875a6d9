SELECT customerid, last_transaction FROM merged_customers
