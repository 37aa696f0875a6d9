SELECT ['state', 'territory', NULL, 'all'][grouping(territory, state) + 1] AS grain, territory, state,
       count(*) AS purchases, sum(totalsaleamount) AS total_sales
FROM (
    SELECT coalesce(list.territory, 'No Territory') AS territory, state, totalsaleamount
    FROM purchase_rows LEFT JOIN territories_with_gaps list USING (state)
)
GROUP BY ROLLUP (territory, state)
