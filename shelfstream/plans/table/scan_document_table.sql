-- Every stored document with its member names and the number of documents that share them.
WITH described AS (
    SELECT
        key,
        value,
        json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        CASE
            WHEN json_type(document, '$._id') = 'VARCHAR' THEN json_extract_string(document, '$._id')
        END AS doc_id,
        CASE
            WHEN is_object
            THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(document))), ','), '')
        END AS shape
    FROM (SELECT *, try_cast(value AS JSON) AS document FROM stored_documents)
)
SELECT *, count(*) OVER (PARTITION BY shape) AS same_shape FROM described
