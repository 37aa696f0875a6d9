SELECT sale_date, CASE WHEN sale_date = first_date AND last_transaction IS NULL THEN 'new' ELSE 'returning' END
           AS customer_kind,
       count(DISTINCT customerid) AS customers, count(*) AS purchases, sum(totalsaleamount) AS total_sales
FROM (
    SELECT customerid, totalsaleamount, CAST(wall_clock AS DATE) AS sale_date,
           min(CAST(wall_clock AS DATE)) OVER (PARTITION BY customerid) AS first_date
    FROM purchase_messages
    WHERE customerid IS NOT NULL
)
LEFT JOIN stored_last_transactions USING (customerid)
GROUP BY ALL
