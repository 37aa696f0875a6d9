SELECT entity, allowance_seconds, count(*) FILTER (lateness / 1e6 > allowance_seconds) AS late,
       count(*) AS messages, late / messages AS late_share
FROM (SELECT entity, lateness, unnest([0, 5, 30, 300, 3600, 14400]) AS allowance_seconds FROM arrivals)
GROUP BY entity, allowance_seconds
