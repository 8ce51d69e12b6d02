-- One row per current item, broken rule and offending field.
WITH items AS (
    SELECT * FROM item_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY row_id DESC) = 1
)
SELECT _id, 'missing' AS rule, field
FROM items UNPIVOT INCLUDE NULLS (text FOR field IN (type, SKU, name))
WHERE text IS NULL OR trim(text, ' ') = ''
UNION ALL
SELECT _id, 'missing', 'Parent'
FROM items
WHERE type = 'variation' AND (Parent IS NULL OR trim(Parent, ' ') = '')
UNION ALL
SELECT _id, 'not_a_flag', field
FROM items UNPIVOT (flag FOR field IN (
    isPublished, IsFeatured, InStock, IsBackordersAllowed, IsSoldIndividually,
    isCustomerReviewsAllowed, attribute1visible, attribute1global, attribute2visible,
    attribute2global, wpcomIsMarkdown
))
WHERE flag NOT BETWEEN 0 AND 1
UNION ALL
SELECT _id, 'bad_price', field
FROM items UNPIVOT (price FOR field IN (RegularPrice, SalePrice))
WHERE price < 0 OR NOT isfinite(price)
UNION ALL
SELECT _id, 'bad_measure', field
FROM items UNPIVOT (measure FOR field IN (weightInLbs, lengthInInch, widthInInch, heightInInch))
WHERE measure <= 0 OR NOT isfinite(measure)
UNION ALL
SELECT _id, 'sale_above_regular', 'SalePrice'
FROM items
WHERE isfinite(SalePrice) AND isfinite(RegularPrice) AND SalePrice > RegularPrice
