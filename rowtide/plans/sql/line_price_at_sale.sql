WITH sales AS (SELECT * FROM line_log WHERE op = 'c' QUALIFY seq = min(seq) OVER (PARTITION BY _id)),
prices AS (SELECT _id, commit_time, seq, image.price FROM product_messages WHERE image.price IS NOT NULL)
SELECT s._id AS order_detail_id, s.image.product_id, s.commit_time, charged, price AS list_price,
       (charged - price)::DECIMAL(11, 2) AS price_gap
FROM sales s LEFT JOIN prices p ON p._id = s.image.product_id AND p.commit_time <= s.commit_time
QUALIFY row_number() OVER (PARTITION BY s._id ORDER BY p.commit_time DESC, p.seq DESC) = 1
