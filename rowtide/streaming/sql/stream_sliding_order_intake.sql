WITH placed AS (SELECT * FROM line_log WHERE op = 'c' QUALIFY seq = min(seq) OVER (PARTITION BY _id))
SELECT time_bucket(INTERVAL 15 MINUTE, commit_time) - to_minutes(earlier) AS window_start,
       count(*) AS line_count, coalesce(sum(image.quantity), 0)::BIGINT AS units,
       round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 2) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM placed WHERE commit_time IS NOT NULL)
GROUP BY ALL
