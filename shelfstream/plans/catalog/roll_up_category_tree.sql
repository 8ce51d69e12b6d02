-- Totals of the current items for every leading run of levels of their category paths.
WITH items AS (
    SELECT * FROM item_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY row_id DESC) = 1
),
paths AS (
    SELECT
        _id,
        InStock,
        CASE WHEN RegularPrice > 0 AND isfinite(RegularPrice) THEN RegularPrice END AS price,
        [trim(x, ' ') FOR x IN string_split(path, '>') IF trim(x, ' ') != ''] AS levels
    FROM (SELECT *, unnest(string_split(Categories, ',')) AS path FROM items)
),
nodes AS (
    SELECT DISTINCT _id, InStock, price, levels[:depth] AS levels
    FROM (SELECT *, unnest(generate_series(1, len(levels))) AS depth FROM paths)
)
SELECT
    array_to_string(levels, ' > ') AS path,
    len(levels)::INTEGER AS depth,
    CASE WHEN len(levels) > 1 THEN array_to_string(levels[:-2], ' > ') END AS parent_path,
    count(*) AS item_count,
    count(*) FILTER (InStock = 1) AS in_stock_count,
    min(price) AS min_price,
    avg(price) AS mean_price,
    max(price) AS max_price
FROM nodes
GROUP BY levels
