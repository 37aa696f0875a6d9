SELECT partitionid, sequencenumber, utc_date AS datecolumn, transactionid,
       CASE WHEN deliveredtime < TIMESTAMPTZ '2024-11-02 00:00:00+00' THEN 1 ELSE 2 END AS run_no
FROM purchase_rows
