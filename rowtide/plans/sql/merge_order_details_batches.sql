SELECT current_lines.*, log_partition, log_offset
FROM current_lines JOIN (SELECT * FROM line_log QUALIFY seq = max(seq) OVER (PARTITION BY _id)) USING (_id)
