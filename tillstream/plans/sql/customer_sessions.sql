WITH openings AS (
    SELECT customerid, enqueuedtime AS session_start
    FROM (SELECT DISTINCT customerid, enqueuedtime FROM hub_rows WHERE customerid IS NOT NULL)
    QUALIFY coalesce(
        enqueuedtime - lag(enqueuedtime) OVER (PARTITION BY customerid ORDER BY enqueuedtime) > INTERVAL 30 MINUTES,
        true)
)
SELECT r.customerid, session_start, max(enqueuedtime) AS session_end,
       count(*) FILTER (entity = 'itemview') AS views, count(*) FILTER (entity = 'transaction') AS purchases,
       sum(totalsaleamount) FILTER (entity = 'transaction') AS total_sales
FROM hub_rows r ASOF JOIN openings o ON r.customerid = o.customerid AND enqueuedtime >= session_start
GROUP BY ALL
