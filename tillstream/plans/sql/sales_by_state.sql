SELECT state, sum(totalsaleamount) AS total_sales FROM purchase_rows GROUP BY state
