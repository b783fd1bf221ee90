-- Buyers of each month of first purchase who buy again in later months, up to November 2026.
WITH bought AS (
    SELECT customer, date_trunc('month', sale_date) AS month, sum(total) AS total
    FROM current_invoice WHERE status <> 2 AND customer IS NOT NULL AND sale_date < DATE '2026-12-01' GROUP BY ALL
),
cohort AS (SELECT customer, min(month) AS cohort_month FROM bought GROUP BY customer),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
grid AS (
    SELECT *, unnest(generate_series(CAST(cohort_month AS TIMESTAMP), TIMESTAMP '2026-11-01', INTERVAL 1 MONTH)) AS month FROM size
),
active AS (SELECT cohort_month, month, count(*) AS active, sum(total) AS total FROM bought JOIN cohort USING (customer) GROUP BY ALL)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, date_diff('month', g.cohort_month, g.month) AS month_no, cohort_size,
       coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS retention, coalesce(total, 0) AS total
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.month = g.month
