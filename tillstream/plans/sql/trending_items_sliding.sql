SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, itemid) AS INTEGER) AS item_rank,
       itemid, count(*) AS views
FROM (
    SELECT itemid, to_timestamp(900 * (floor(epoch(enqueuedtime) / 900) - unnest([0, 1, 2, 3]))) AS window_start
    FROM view_rows
    WHERE itemid IS NOT NULL
)
GROUP BY window_start, itemid
QUALIFY item_rank <= 5
