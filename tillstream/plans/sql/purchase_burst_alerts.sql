WITH known AS (
    SELECT DISTINCT customerid, transactionid, enqueuedtime FROM purchase_rows WHERE transactionid IS NOT NULL
)
SELECT customerid, alert_time, count(DISTINCT transactionid) AS transactions, min(enqueuedtime) AS first_time
FROM (SELECT DISTINCT customerid, enqueuedtime AS alert_time FROM known)
JOIN known USING (customerid)
WHERE epoch_us(alert_time) - epoch_us(enqueuedtime) BETWEEN 0 AND 300000000
GROUP BY ALL
HAVING transactions >= 5
