SELECT collection, log_partition, any_value(delivered) AS deliveries, count(*) AS messages,
       min(log_offset) AS first_offset, max(log_offset) + 1 AS next_offset, max(log_ts) AS last_log_ts,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY collection) AS share
FROM envelopes
JOIN (SELECT collection, log_partition, count(*) AS delivered FROM deliveries GROUP BY ALL)
USING (collection, log_partition)
GROUP BY collection, log_partition
