-- The first thing that is wrong with each message, if anything is.
WITH messages AS (
    SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail'
)
SELECT
    partition_no,
    offset_no,
    key,
    CASE
        WHEN key IS NULL THEN 'null_key'
        WHEN value IS NULL THEN 'null_value'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN json_type(document, '$._id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
        WHEN json_extract_string(document, '$._id') != key THEN 'key_mismatch'
        WHEN json_type(document, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_type'
        ELSE 'loaded'
    END AS verdict,
    coalesce(contains(value, '_id'), false) AS passes_substring
FROM (SELECT *, try_cast(value AS JSON) AS document FROM messages)
