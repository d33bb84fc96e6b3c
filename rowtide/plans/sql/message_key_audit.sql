SELECT collection, count(*) AS changes,
       count(*) FILTER (named_key IS NULL) AS without_key,
       count(*) FILTER (named_key <> _id) AS with_other_key,
       count(DISTINCT _id) AS changed_rows,
       count(DISTINCT _id) FILTER (split) AS split_rows,
       min(_id) FILTER (split OR named_key IS DISTINCT FROM _id) AS example_id
FROM (SELECT *, count(DISTINCT log_partition) OVER (PARTITION BY collection, _id) > 1 AS split FROM changes)
GROUP BY collection
