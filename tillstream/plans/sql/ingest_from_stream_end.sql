SELECT partitionid, sequencenumber, utc_date AS datecolumn, transactionid, totalsaleamount
FROM purchase_rows
WHERE enqueuedtime >= TIMESTAMPTZ '2024-11-02 00:00:00+00'
