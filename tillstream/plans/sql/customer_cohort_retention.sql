WITH weeks AS (
    SELECT DISTINCT customerid, CAST(date_trunc('week', timezone('America/New_York', transactiontime)) AS DATE) AS week
    FROM merged_transactions WHERE customerid IS NOT NULL
),
cohorts AS (
    SELECT customerid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY customerid
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (customerid)
GROUP BY cohort_week, week, cohort_size
