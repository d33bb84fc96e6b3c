SELECT collection, _id, count(*) FILTER (op <> 'd') AS upserts, count(*) FILTER (op = 'd') AS deletes,
       unnest(arg_max(stamp, seq)),
       CASE arg_max(op, seq) WHEN 'd' THEN 'may_stay_live' ELSE 'may_stay_deleted' END AS exposure
FROM changes GROUP BY collection, _id HAVING upserts > 0 AND deletes > 0
