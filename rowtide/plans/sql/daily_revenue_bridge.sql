WITH states AS (
    SELECT log_ts::DATE AS log_date,
           CASE WHEN image IS NOT NULL THEN coalesce(amount, 0) END AS worth,
           lag(worth) OVER (PARTITION BY _id ORDER BY seq) AS previous
    FROM line_log
)
SELECT log_date,
       round(coalesce(sum(worth) FILTER (previous IS NULL), 0), 2)::DECIMAL(38, 2) AS added,
       round(coalesce(sum(worth - previous), 0), 2)::DECIMAL(38, 2) AS amended,
       round(coalesce(sum(-previous) FILTER (worth IS NULL), 0), 2)::DECIMAL(38, 2) AS removed,
       round(coalesce(sum(worth), 0) - coalesce(sum(previous), 0), 2)::DECIMAL(38, 2) AS net
FROM states WHERE log_date IS NOT NULL GROUP BY log_date
