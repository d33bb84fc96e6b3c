WITH marked AS (
    SELECT *, image.price IS DISTINCT FROM lag(image.price) OVER (PARTITION BY _id ORDER BY seq) AS starts
    FROM product_messages WHERE image.price IS NOT NULL
),
periods AS (
    SELECT _id AS product_id, period_no, image.price, arg_min_null(cdc_time, seq) AS valid_from, count(*) AS messages
    FROM (SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY _id ORDER BY seq))::INTEGER AS period_no FROM marked)
    GROUP BY ALL
)
SELECT product_id, period_no, price, lag(price) OVER by_product AS previous_price,
       valid_from, lead(valid_from) OVER by_product AS valid_to, messages
FROM periods
WINDOW by_product AS (PARTITION BY product_id ORDER BY period_no)
