-- Totals of the current items per type.
WITH items AS (
    SELECT * FROM item_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY row_id DESC) = 1
)
SELECT
    coalesce(type, '') AS type,
    count(*) AS item_count,
    count(*) FILTER (isPublished = 1) AS published_count,
    count(*) FILTER (InStock = 1) AS in_stock_count,
    avg(RegularPrice) FILTER (RegularPrice > 0 AND isfinite(RegularPrice)) AS mean_price
FROM items
GROUP BY ALL
