SELECT collection, log_partition, log_offset, _id, cdc_changed, cdc_time FROM changes WHERE op = 'd'
