SELECT as_of, unnest(image), unnest(stamp)
FROM (
    SELECT *
    FROM (SELECT unnest(['2025-04-01', '2025-04-15', '2025-05-01', '2025-05-15'])::TIMESTAMP AS as_of)
    JOIN product_log ON seq = 0 OR cdc_time < as_of
    QUALIFY seq = max(seq) OVER (PARTITION BY as_of, _id)
)
WHERE image IS NOT NULL
