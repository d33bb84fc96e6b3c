SELECT _id, unnest(arg_max(image, seq)), unnest(arg_max(stamp, seq))
FROM order_messages GROUP BY _id HAVING count(image) > 0
