SELECT state,
       sum(totalsaleamount) FILTER (deliveredtime < TIMESTAMPTZ '2024-11-02 00:00:00+00') AS sales_at_stop,
       sum(totalsaleamount) AS total_sales
FROM purchase_rows
GROUP BY state
