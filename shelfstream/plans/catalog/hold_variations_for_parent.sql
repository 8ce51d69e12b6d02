-- Each row with a Parent, and the first row that has that SKU.
SELECT
    row_id,
    _id,
    Parent,
    parent_row_id,
    CASE
        WHEN parent_row_id <= row_id THEN 'passed'
        WHEN parent_row_id > row_id THEN 'released'
        ELSE 'held'
    END AS status
FROM item_rows
LEFT JOIN (SELECT SKU AS Parent, min(row_id) AS parent_row_id FROM item_rows GROUP BY SKU)
    USING (Parent)
WHERE Parent IS NOT NULL
