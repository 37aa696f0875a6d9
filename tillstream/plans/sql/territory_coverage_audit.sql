WITH states AS (
    SELECT unnest(['territories', 'territories_with_gaps']) AS list_name, state,
           count(*) AS purchases, sum(totalsaleamount) AS total_sales
    FROM purchase_rows
    GROUP BY state
),
lists AS (
    SELECT 'territories' AS list_name, state, territory FROM territories
    UNION ALL
    SELECT 'territories_with_gaps', state, territory FROM territories_with_gaps
)
SELECT s.list_name, s.state, count(l.state) AS list_rows,
       CASE WHEN count(l.state) = 0 THEN 'unlisted' WHEN count(l.state) > 1 THEN 'multiplied'
            WHEN count(territory) = 0 THEN 'unnamed' ELSE 'ok' END AS finding,
       purchases, total_sales
FROM states s LEFT JOIN lists l ON l.list_name = s.list_name AND l.state = s.state
GROUP BY ALL
