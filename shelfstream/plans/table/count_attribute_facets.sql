-- The published documents per lower-cased attribute name and value, from either slot.
WITH attributes AS (
    SELECT
        key,
        json_extract(document, '$.InStock')::VARCHAR = '1' AS in_stock,
        json_extract_string(document, format('$.options.{0}.{0}Name', slot)) AS name,
        json_extract_string(document, format('$.options.{0}.{0}Values', slot)) AS listed
    FROM (
        SELECT key, try_cast(value AS JSON) AS document, unnest(['attribute1', 'attribute2']) AS slot
        FROM stored_documents
    )
    WHERE json_extract(document, '$.isPublished')::VARCHAR = '1'
)
SELECT
    lower(trim(name, ' ')) AS attribute,
    lower(trim(entry, ' ')) AS attribute_value,
    count(DISTINCT key) AS item_count,
    count(DISTINCT key) FILTER (in_stock) AS in_stock_count
FROM (SELECT *, unnest(string_split(listed, ',')) AS entry FROM attributes)
WHERE attribute != '' AND attribute_value != ''
GROUP BY ALL
