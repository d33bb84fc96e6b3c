WITH keyed AS (
    SELECT collection, seq, log_partition, log_offset, message_class,
           CASE WHEN message_class = 'tombstone' THEN named_key ELSE _id END AS _id
    FROM messages WHERE message_class IN ('tombstone', 'read', 'upsert', 'delete')
),
neighbours AS (
    SELECT *, lag(message_class, 1, 'none') OVER by_key AS class_before,
           lead(message_class, 1, 'none') OVER by_key AS class_after
    FROM keyed WHERE _id IS NOT NULL
    WINDOW by_key AS (PARTITION BY collection, _id ORDER BY seq)
)
SELECT collection, _id,
       CASE message_class WHEN 'delete' THEN 'lost_tombstone' ELSE 'lost_delete' END AS problem,
       log_partition, log_offset
FROM neighbours
WHERE CASE message_class WHEN 'delete' THEN class_after WHEN 'tombstone' THEN class_before END
      NOT IN ('delete', 'tombstone')
