SELECT territory,
       CAST(row_number() OVER (PARTITION BY territory ORDER BY count(*) DESC, itemid) AS INTEGER) AS item_rank,
       itemid, count(*) AS purchases, count(DISTINCT customerid) AS buyers, sum(totalsaleamount) AS total_sales
FROM purchase_messages JOIN named_territories USING (state)
WHERE itemid IS NOT NULL
GROUP BY territory, itemid
QUALIFY item_rank <= 10
