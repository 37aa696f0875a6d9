SELECT transactionid, customerid, itemid, transactiontime FROM merged_transactions
