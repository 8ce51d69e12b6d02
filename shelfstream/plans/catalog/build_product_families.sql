-- Each current item with the variations whose Parent resolves to it.
WITH items AS (
    SELECT * FROM item_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY row_id DESC) = 1
),
owners AS (
    SELECT * FROM items
    WHERE SKU IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY SKU ORDER BY row_id DESC) = 1
),
priced AS (
    SELECT *, CASE WHEN RegularPrice > 0 AND isfinite(RegularPrice) THEN RegularPrice END AS price
    FROM items
)
SELECT
    product._id,
    product.SKU,
    product.name,
    count(*) AS variation_count,
    count(*) FILTER (child.InStock = 1) AS in_stock_count,
    min(price) AS min_price,
    max(price) AS max_price,
    list(
        struct_pack(child._id, child.SKU, child.RegularPrice, child.InStock)
        ORDER BY child."Position" NULLS LAST, child._id
    ) AS variations
FROM owners AS product JOIN priced AS child ON child.Parent = product.SKU
GROUP BY ALL
