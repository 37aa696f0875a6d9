SELECT *, sum(total_sales) OVER (PARTITION BY local_date ORDER BY local_hour) AS day_sales_so_far
FROM (
    SELECT CAST(wall_clock AS DATE) AS local_date, CAST(hour(wall_clock) AS INTEGER) AS local_hour,
           count(*) AS purchases, sum(totalsaleamount) AS total_sales
    FROM purchase_rows
    GROUP BY ALL
)
