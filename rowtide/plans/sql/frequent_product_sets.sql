WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) / count(DISTINCT order_id) OVER () AS share
    FROM (
        SELECT DISTINCT order_id, product_id FROM live_lines SEMI JOIN live_orders USING (order_id)
        WHERE product_id IS NOT NULL
    )
),
pairs AS (
    SELECT order_id, [s.product_id, m.product_id] AS product_ids, s.share * m.share AS share
    FROM members s JOIN members m USING (order_id) WHERE s.product_id < m.product_id
    QUALIFY count(*) OVER (PARTITION BY s.product_id, m.product_id) >= 3
),
triples AS (
    SELECT order_id, list_append(s.product_ids, m.product_id) AS product_ids, s.share * m.share AS share
    FROM pairs s JOIN members m USING (order_id) WHERE s.product_ids[-1] < m.product_id
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, m.product_id) >= 3
),
quadruples AS (
    SELECT order_id, list_append(s.product_ids, m.product_id) AS product_ids, s.share * m.share AS share
    FROM triples s JOIN members m USING (order_id) WHERE s.product_ids[-1] < m.product_id
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, m.product_id) >= 3
)
SELECT product_ids, count(*) AS baskets, count(*) / (SELECT count(DISTINCT order_id) FROM members) / max(share) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY product_ids
