SELECT c.customerid, last_transaction, transactionid, itemid
FROM stored_last_transactions c
LEFT JOIN stored_transactions t ON t.customerid = c.customerid AND transactiontime = last_transaction
