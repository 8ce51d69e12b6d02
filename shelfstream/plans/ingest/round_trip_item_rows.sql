-- The item rows whose published fields mention _id, without the fields that are not published.
WITH published AS (
    SELECT * EXCLUDE (exported_at) REPLACE (
        NULL::VARCHAR AS Stock,
        NULL::VARCHAR AS Upsells,
        NULL::VARCHAR AS CrossSells,
        NULL::VARCHAR AS ExternalURL,
        NULL::VARCHAR AS ButtonText,
        NULL::INTEGER AS "Position"
    )
    FROM item_rows
)
SELECT * FROM published
WHERE published._id IS NOT NULL OR contains(json_extract(to_json(published), '$.*')::VARCHAR, '_id')
