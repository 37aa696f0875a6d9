WITH RECURSIVE links AS (
    SELECT item, neighbour
    FROM (
        SELECT customerid, unnest([transaction_item, view_item]) AS item,
               unnest([view_item, transaction_item]) AS neighbour
        FROM follow_ups
        WHERE view_item IS NOT NULL
    )
    GROUP BY ALL
    HAVING count(DISTINCT customerid) >= 2
),
-- Only an item below all its neighbours can be the least of a group.
reached(itemid, origin) AS (
    SELECT DISTINCT itemid, itemid
    FROM hub_rows
    WHERE customerid IS NOT NULL AND itemid IS NOT NULL
      AND itemid NOT IN (SELECT item FROM links WHERE neighbour < item)
    UNION
    SELECT neighbour, origin FROM reached JOIN links ON item = itemid WHERE neighbour > origin
)
SELECT itemid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY itemid
