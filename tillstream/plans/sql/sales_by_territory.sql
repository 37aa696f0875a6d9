SELECT territory, sum(totalsaleamount) AS total_sales
FROM purchase_rows JOIN territories USING (state)
GROUP BY territory
