WITH customers AS (
    SELECT utc_hour, timezone('UTC', date_trunc('minute', timezone('UTC', enqueuedtime))) AS peak_start, customerid,
           count(*) AS messages, count(*) FILTER (entity = 'itemview') AS views
    FROM hub_rows
    WHERE customerid IS NOT NULL
    GROUP BY ALL
),
minutes AS (
    SELECT utc_hour AS hour_start, peak_start,
           CAST(sum(messages - views) AS BIGINT) AS purchases, CAST(sum(views) AS BIGINT) AS views,
           first(customerid ORDER BY messages DESC, customerid) AS top_customerid,
           max(messages) / sum(messages) AS top_share
    FROM customers
    GROUP BY ALL
)
SELECT * FROM minutes
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY purchases + views DESC, peak_start) = 1
