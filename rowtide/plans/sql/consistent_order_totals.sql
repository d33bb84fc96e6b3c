WITH considered AS (
    SELECT * FROM changes WHERE collection <> 'products' AND lsn IS NOT NULL AND log_ts < '2025-05-01'
),
newest AS (
    SELECT * FROM considered QUALIFY row_number() OVER (PARTITION BY collection ORDER BY lsn DESC, seq DESC) = 1
),
slowest AS (SELECT * FROM newest QUALIFY count(*) OVER () = 2 ORDER BY lsn, collection <> 'orders' LIMIT 1),
cut AS (SELECT coalesce(min(c.lsn), min(s.lsn)) AS cut_lsn FROM slowest s LEFT JOIN considered c ON c.tx_id = s.tx_id),
orders_then AS (
    SELECT * FROM order_log WHERE seq = 0 OR (log_ts < '2025-05-01' AND lsn < (FROM cut))
    QUALIFY seq = max(seq) OVER (PARTITION BY _id)
),
lines_then AS (
    SELECT * FROM line_log WHERE seq = 0 OR (log_ts < '2025-05-01' AND lsn < (FROM cut))
    QUALIFY seq = max(seq) OVER (PARTITION BY _id)
)
SELECT o._id AS order_id, o.image.status, count(l._id) AS line_count,
       round(coalesce(sum(l.amount), 0), 2)::DECIMAL(38, 2) AS total, (FROM cut) AS cut_lsn
FROM orders_then o LEFT JOIN lines_then l ON l.image.order_id = o._id
WHERE o.image IS NOT NULL GROUP BY 1, 2
