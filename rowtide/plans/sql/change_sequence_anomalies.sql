SELECT collection, log_partition, log_offset, _id, previous_op, anomaly
FROM (SELECT *, lag(op) OVER (PARTITION BY collection, _id ORDER BY seq) AS previous_op FROM reads_and_changes)
JOIN (
    VALUES ('rc', 'insert_over_row'), ('cc', 'insert_over_row'), ('uc', 'insert_over_row'),
           ('u', 'update_without_row'), ('du', 'update_after_delete'),
           ('d', 'delete_without_row'), ('dd', 'double_delete')
) anomalies(ops, anomaly) ON ops = concat(previous_op, op)
