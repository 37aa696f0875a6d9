SELECT customerid, last_purchase, last_purchase + INTERVAL 72 HOURS AS lapsed_at
FROM (
    SELECT customerid, enqueuedtime AS last_purchase FROM purchase_rows
    UNION
    SELECT customerid, last_transaction FROM stored_last_transactions
)
WHERE customerid IS NOT NULL
QUALIFY coalesce(lead(last_purchase) OVER (PARTITION BY customerid ORDER BY last_purchase) > lapsed_at, true)
    AND lapsed_at < (SELECT max(enqueuedtime) FROM purchase_rows WHERE customerid IS NOT NULL)
