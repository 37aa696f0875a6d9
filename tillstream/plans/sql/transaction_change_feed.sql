SELECT transactionid, customerid, itemid, transactiontime, CAST(sum(sign) AS BIGINT) AS change
FROM (SELECT *, 1 AS sign FROM merged_transactions UNION ALL BY NAME SELECT *, -1 AS sign FROM stored_transactions)
GROUP BY ALL
HAVING sum(sign) <> 0
