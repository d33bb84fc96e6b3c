SELECT collection, m.log_partition, m.log_offset, m.log_ts, m.message_class,
       keyed.op, keyed._id, keyed.cdc_changed, keyed.cdc_time, keyed.commit_time, keyed.lsn, keyed.tx_id
FROM messages m LEFT JOIN reads_and_changes keyed USING (collection, seq)
