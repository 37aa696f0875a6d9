SELECT customerid, count(*) AS purchases, sum(totalsaleamount) AS total_sales,
       min(enqueuedtime) AS first_transaction, max(enqueuedtime) AS last_transaction
FROM purchase_rows
WHERE customerid IS NOT NULL
GROUP BY customerid
