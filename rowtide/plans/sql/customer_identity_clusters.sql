WITH RECURSIVE contacts AS (
    SELECT order_id, 'phone ' || phone AS contact FROM live_orders WHERE phone NOT IN ('', '9999999999')
    UNION ALL
    SELECT order_id, 'address ' || regexp_replace(trim(lower(address), ' '), ' +', ' ', 'g')
    FROM live_orders WHERE trim(address, ' ') <> ''
),
spokes AS (SELECT order_id, min(order_id) OVER (PARTITION BY contact) AS hub FROM contacts),
links AS MATERIALIZED (SELECT order_id AS one, hub AS other FROM spokes UNION SELECT hub, order_id FROM spokes),
reached(order_id, origin) AS (
    SELECT order_id, order_id FROM live_orders
    UNION
    SELECT other, origin FROM reached JOIN links ON one = order_id WHERE origin < other
)
SELECT order_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY order_id
