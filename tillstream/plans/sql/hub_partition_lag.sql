SELECT entity, partitionid, utc_hour AS hour_start, count(*) AS messages,
       CAST(sum(copies - 1) AS BIGINT) AS redelivered, CAST(sum(bytes) AS BIGINT) AS body_bytes,
       avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms
FROM (
    SELECT entity, partitionid, sequencenumber, utc_hour, coalesce(octet_length(body), 0) AS bytes,
           (epoch_us(deliveredtime) - epoch_us(enqueuedtime)) / 1000 AS lag_ms, count(*) AS copies
    FROM hub_rows
    GROUP BY ALL
)
GROUP BY ALL
