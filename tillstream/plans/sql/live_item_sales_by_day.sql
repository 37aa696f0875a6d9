SELECT utc_date AS sale_date, itemid, count(*) AS purchases, sum(totalsaleamount) AS total_sales
FROM purchase_rows
WHERE itemid IS NOT NULL
GROUP BY ALL
