WITH dated AS (
    SELECT phone, amount, date_trunc('month', order_date)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY phone) AS cohort_month
    FROM live_orders LEFT JOIN order_sums USING (order_id)
    WHERE order_date IS NOT NULL AND phone NOT IN ('', '9999999999')
),
cohorts AS (SELECT cohort_month, count(DISTINCT phone) AS cohort_size FROM dated GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT phone) AS active_customers, count(*) AS order_count,
       round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 2) AS revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY ALL
