SELECT coalesce(list.territory, 'No Territory') AS territory, sum(totalsaleamount) AS total_sales
FROM purchase_rows LEFT JOIN territories_with_gaps list USING (state)
GROUP BY list.territory
