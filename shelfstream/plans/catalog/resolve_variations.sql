-- Each current variation, with its parent's value wherever it has none of its own.
WITH items AS (
    SELECT * FROM item_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY row_id DESC) = 1
),
owners AS (
    SELECT * FROM items
    WHERE SKU IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY SKU ORDER BY row_id DESC) = 1
)
SELECT
    own._id,
    own.Parent,
    product._id AS parent_id,
    coalesce(own.Description, product.Description) AS Description,
    coalesce(own.Categories, product.Categories) AS Categories,
    coalesce(own.Images, product.Images) AS Images,
    coalesce(own.weightInLbs, product.weightInLbs) AS weightInLbs,
    coalesce(own.lengthInInch, product.lengthInInch) AS lengthInInch,
    coalesce(own.widthInInch, product.widthInInch) AS widthInInch,
    coalesce(own.heightInInch, product.heightInInch) AS heightInInch
FROM items AS own LEFT JOIN owners AS product ON product.SKU = own.Parent
WHERE own.Parent IS NOT NULL
