SELECT state, count(*) AS transactions, sum(totalsaleamount) AS total_sales FROM last_messages GROUP BY state
