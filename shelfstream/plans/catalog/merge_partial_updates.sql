-- Per item, the newest value of each field that is not null.
SELECT
    _id,
    arg_max(COLUMNS(* EXCLUDE (_id, row_id, exported_at)), (item_rows.exported_at, row_id)),
    max(exported_at) AS exported_at
FROM item_rows
WHERE _id IS NOT NULL
GROUP BY _id
