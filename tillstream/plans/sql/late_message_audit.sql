SELECT entity, partitionid, utc_date AS enqueued_date, count(*) AS messages,
       count(*) FILTER (lateness > 0) AS out_of_order, count(*) FILTER (lateness > 30000000) AS late,
       max(lateness) // 1000 AS max_lateness_ms
FROM arrivals
GROUP BY ALL
