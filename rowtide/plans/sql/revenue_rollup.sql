SELECT CASE WHEN grouping(order_day) = 0 THEN 'day'
            WHEN grouping(order_month) = 0 THEN 'month' ELSE 'total' END AS level,
       coalesce(order_day, order_month) AS period_start,
       count(*) AS order_count,
       count(DISTINCT phone) FILTER (phone NOT IN ('', '9999999999')) AS buyers,
       round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 2) AS revenue
FROM (
    SELECT *, order_date::DATE AS order_day, date_trunc('month', order_date)::DATE AS order_month
    FROM live_orders LEFT JOIN order_sums USING (order_id)
)
GROUP BY GROUPING SETS ((order_day), (order_month), ())
