SELECT utc_hour AS window_start, state, count(*) AS purchases, sum(totalsaleamount) AS total_sales
FROM purchase_rows
GROUP BY ALL
