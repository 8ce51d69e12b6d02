-- The newest count of each depot, summed per product and set against the stored stock flag.
WITH counts AS (
    SELECT * FROM product_updates
    WHERE PRODUCTID IS NOT NULL AND depot IS NOT NULL
        AND changed_at IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY PRODUCTID, depot ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
stock AS (
    SELECT
        PRODUCTID::VARCHAR AS key,
        coalesce(sum(quantity) FILTER (quantity > 0 AND is_active IS NOT false), 0) AS on_hand,
        count(*) AS depots,
        max(changed_at) AS counted_at
    FROM counts
    GROUP BY PRODUCTID
),
items AS (
    SELECT
        key,
        json_extract_string(document, '$.SKU') AS SKU,
        json_extract(document, '$.InStock')::VARCHAR AS flag
    FROM (SELECT key, try_cast(value AS JSON) AS document FROM stored_documents)
)
SELECT
    key,
    SKU,
    IF(on_hand = 0, 'oversold', 'hidden') AS mismatch,
    on_hand::BIGINT AS on_hand,
    depots,
    counted_at
FROM stock JOIN items USING (key)
WHERE flag = IF(on_hand = 0, '1', '0')
