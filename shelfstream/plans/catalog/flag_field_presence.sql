-- 1 for every feed field that has a value and 0 for every null.
SELECT row_id, (COLUMNS(* EXCLUDE (row_id, exported_at)) IS NOT NULL)::INTEGER FROM item_rows
