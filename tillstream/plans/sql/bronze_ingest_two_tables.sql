SELECT unnest(['transactions_basic', 'transactions_basic2']) AS table_name, utc_date AS datecolumn,
       count(*) AS row_count, count(transactionid) AS decoded_rows,
       timezone('UTC', min(wall_clock)) AS first_local_time, timezone('UTC', max(wall_clock)) AS last_local_time
FROM purchase_rows
GROUP BY utc_date
