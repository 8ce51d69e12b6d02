-- The current items whose trimmed, lower-cased SKU another one has.
WITH items AS (
    SELECT * FROM item_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY row_id DESC) = 1
)
SELECT
    _id,
    SKU,
    sku_key,
    count(*) OVER (PARTITION BY sku_key) AS item_count,
    arg_max(_id, row_id) OVER (PARTITION BY sku_key) AS newest_id
FROM (SELECT *, lower(trim(SKU, ' ')) AS sku_key FROM items)
WHERE sku_key != ''
QUALIFY item_count > 1
