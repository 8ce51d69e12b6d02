-- Each image that a current item lists.
WITH items AS (
    SELECT * FROM item_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY row_id DESC) = 1
),
listed AS (
    SELECT _id, [trim(x, ' ') FOR x IN string_split(Images, ',') IF trim(x, ' ') != ''] AS urls
    FROM items
)
SELECT
    url,
    CASE
        WHEN lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%'
        THEN lower(regexp_split_to_array(url, '[/?#]')[3])
    END AS host,
    count(DISTINCT _id) AS item_count,
    count(DISTINCT _id) FILTER (url = urls[1]) AS primary_count,
    min(_id) AS first_item_id
FROM (SELECT *, unnest(urls) AS url FROM listed)
GROUP BY url
