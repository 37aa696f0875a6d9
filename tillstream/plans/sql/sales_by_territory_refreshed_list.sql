SELECT filename, coalesce(list.territory, 'No Territory') AS territory,
       count(*) AS purchases, sum(totalsaleamount) AS total_sales
FROM (
    SELECT filename, state, totalsaleamount
    FROM purchase_rows
    ASOF LEFT JOIN (SELECT uploadedtime, max(filename) AS filename FROM territory_files GROUP BY ALL)
      ON enqueuedtime >= uploadedtime
)
LEFT JOIN upload_lines list USING (filename, state)
GROUP BY ALL
