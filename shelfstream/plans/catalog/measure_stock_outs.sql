-- Rows out of stock form one spell while the same number of rows in stock precede them.
WITH observed AS (
    SELECT
        _id,
        InStock,
        exported_at,
        sum(InStock) OVER (PARTITION BY _id ORDER BY exported_at, row_id) - InStock AS restocks
    FROM item_rows
    WHERE _id IS NOT NULL AND InStock IN (0, 1)
)
SELECT
    _id,
    row_number() OVER (PARTITION BY _id ORDER BY restocks) AS spell_no,
    min(exported_at) AS started_at,
    max(exported_at) FILTER (InStock = 1) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds,
    count(*) FILTER (InStock = 0) AS observations
FROM observed
GROUP BY _id, restocks
HAVING observations > 0
