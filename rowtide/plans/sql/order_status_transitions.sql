WITH run_starts AS (
    SELECT * FROM order_messages WHERE message_class = 'upsert'
    WINDOW by_key AS (PARTITION BY _id ORDER BY seq)
    QUALIFY row_number() OVER by_key = 1 OR image.status IS DISTINCT FROM lag(image.status) OVER by_key
),
moves AS (
    SELECT _id, lag(image.status) OVER by_order AS from_status, image.status AS to_status,
           epoch_ms(commit_time) - epoch_ms(lag(commit_time) OVER by_order) AS duration
    FROM run_starts
    WINDOW by_order AS (PARTITION BY _id ORDER BY seq)
    QUALIFY row_number() OVER by_order > 1
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT _id) AS order_count,
       avg(duration) AS mean_ms, median(duration)::DOUBLE AS median_ms
FROM moves GROUP BY ALL
