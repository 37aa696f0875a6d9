SELECT batch_date, state, sum(totalsaleamount) AS total_sales,
       count(*) FILTER (delivery_date = batch_date) AS batch_rows
FROM (SELECT DISTINCT delivery_date AS batch_date FROM purchase_rows)
JOIN purchase_rows ON delivery_date <= batch_date
GROUP BY ALL
