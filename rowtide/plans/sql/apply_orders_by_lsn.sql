SELECT _id, unnest(arg_max(image, turn)), unnest(arg_max(stamp, turn)), arg_max_null(lsn, turn) AS lsn
FROM (SELECT *, row_number() OVER (ORDER BY lsn NULLS FIRST, seq) AS turn FROM order_log)
GROUP BY _id HAVING count(image) > 0
