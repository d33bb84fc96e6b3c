SELECT report_day, image.status, count(*) AS order_count
FROM (
    SELECT report_day, arg_max_null(image, seq) AS image
    FROM (SELECT unnest(generate_series(DATE '2025-03-16', DATE '2025-05-31', INTERVAL 1 DAY))::DATE AS report_day)
    JOIN order_log ON seq = 0 OR log_ts::DATE <= report_day
    GROUP BY report_day, _id
)
WHERE image IS NOT NULL GROUP BY ALL
