-- The pairs of options that a variable product offers and none of its variations covers.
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
listed AS (
    SELECT
        _id,
        [trim(x, ' ') FOR x IN string_split(attribute1Values, ',') IF trim(x, ' ') != ''] AS list1,
        [trim(x, ' ') FOR x IN string_split(attribute2Values, ',') IF trim(x, ' ') != ''] AS list2
    FROM items
    WHERE type = 'variable'
),
offered AS (
    SELECT DISTINCT _id, value1, unnest(if(len(list2) > 0, list2, [''])) AS value2
    FROM (SELECT *, unnest(if(len(list1) > 0, list1, [''])) AS value1 FROM listed)
)
SELECT * FROM offered
WHERE (value1 != '' OR value2 != '') AND NOT EXISTS (
    SELECT 1
    FROM owners JOIN items AS child ON child.Parent = owners.SKU
    WHERE owners._id = offered._id
        AND (value1 = '' OR coalesce(trim(child.attribute1Values, ' '), '') IN ('', value1))
        AND (value2 = '' OR coalesce(trim(child.attribute2Values, ' '), '') IN ('', value2))
)
