WITH members AS (
    SELECT DISTINCT (customerid, utc_date) AS basket, itemid
    FROM purchase_rows
    WHERE customerid IS NOT NULL AND itemid IS NOT NULL
),
pairs AS (
    SELECT basket, a.itemid AS item_a, b.itemid AS item_b
    FROM members a JOIN members b USING (basket)
    WHERE a.itemid < b.itemid
    QUALIFY count(*) OVER (PARTITION BY item_a, item_b) >= 5
)
SELECT item_a, item_b, item_c, count(*) AS baskets, count(*) / (SELECT count(DISTINCT basket) FROM members) AS support
FROM (
    SELECT item_a, item_b, itemid AS item_c FROM pairs JOIN members USING (basket) WHERE itemid > item_b
    UNION ALL
    SELECT item_a, item_b, NULL FROM pairs
)
GROUP BY item_a, item_b, item_c
HAVING baskets >= 5
