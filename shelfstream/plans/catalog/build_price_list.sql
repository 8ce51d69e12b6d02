-- The price of each current, published item on 2024-03-20.
WITH items AS (
    SELECT * FROM item_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY row_id DESC) = 1
),
trimmed AS (
    SELECT
        *,
        nullif(trim(DateSalePriceStarts, ' '), '')[:10] AS starts,
        nullif(trim(DateSalePriceEnds, ' '), '')[:10] AS ends
    FROM items
    WHERE isPublished = 1 AND RegularPrice > 0 AND isfinite(RegularPrice)
)
SELECT
    _id,
    SKU,
    RegularPrice,
    CASE
        WHEN SalePrice IS NULL THEN 'none'
        WHEN SalePrice < 0 OR isnan(SalePrice) OR SalePrice >= RegularPrice
            OR starts IS DISTINCT FROM try_cast(starts AS DATE)::VARCHAR
            OR ends IS DISTINCT FROM try_cast(ends AS DATE)::VARCHAR
            OR starts > ends
            THEN 'invalid'
        WHEN starts > '2024-03-20' THEN 'upcoming'
        WHEN ends < '2024-03-20' THEN 'ended'
        ELSE 'active'
    END AS sale_status,
    if(sale_status = 'active', SalePrice, RegularPrice) AS price
FROM trimmed
