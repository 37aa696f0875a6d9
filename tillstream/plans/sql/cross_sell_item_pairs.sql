SELECT transaction_item,
       CAST(row_number() OVER (PARTITION BY transaction_item ORDER BY customers DESC, pairs DESC, view_item) AS INTEGER)
           AS pair_rank,
       view_item, customers, pairs, pairs / sum(pairs) OVER (PARTITION BY transaction_item) AS pair_share
FROM (
    SELECT transaction_item, view_item, count(DISTINCT customerid) AS customers, count(*) AS pairs
    FROM (SELECT DISTINCT * FROM follow_ups WHERE view_item IS NOT NULL)
    GROUP BY ALL
)
QUALIFY pair_rank <= 5
