SELECT _id, unnest(arg_max(image, seq)), unnest(arg_max(stamp, seq))
FROM line_messages WHERE op <> 'r' GROUP BY _id HAVING count(image) > 0
