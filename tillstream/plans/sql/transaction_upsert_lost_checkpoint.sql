SELECT transactionid, customerid, itemid, transactiontime FROM merged_transactions WHERE transactionid IS NOT NULL
