SELECT collection, time_bucket(INTERVAL 10 SECOND, log_ts) AS window_start,
       count(*) FILTER (message_class = 'upsert' AND op = 'c') AS inserted,
       count(*) FILTER (message_class = 'upsert' AND op = 'u') AS updated,
       count(*) FILTER (message_class = 'delete') AS deleted,
       count(*) FILTER (message_class NOT IN ('upsert', 'delete')) AS skipped
FROM messages GROUP BY ALL
