-- Each distinct update with three members of its product's document.
SELECT DISTINCT
    update_id,
    PRODUCTID,
    depot,
    quantity,
    unit_cost,
    key IS NOT NULL AS found,
    json_extract_string(document, '$.SKU') AS SKU,
    json_extract_string(document, '$.name') AS name,
    CASE
        WHEN json_type(document, '$.RegularPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(json_extract(document, '$.RegularPrice') AS DOUBLE)
    END AS RegularPrice
FROM product_updates
LEFT JOIN (SELECT key, try_cast(value AS JSON) AS document FROM stored_documents)
    ON key = PRODUCTID::VARCHAR
