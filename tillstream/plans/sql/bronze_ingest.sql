SELECT sequencenumber, partitionid, huboffset, publisher, partitionkey, json,
       timezone('UTC', wall_clock) AS enqueuedtime, utc_date AS datecolumn,
       transactionid, customerid, itemid, state, totalsaleamount
FROM purchase_rows
