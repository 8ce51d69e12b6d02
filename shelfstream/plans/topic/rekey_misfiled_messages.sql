-- The last document of each item id, if it was sent under another key or none and not deleted since.
WITH messages AS (
    SELECT
        try(decode(key)) AS key, try(decode(value)) AS value, value IS NULL AS is_delete,
        partition_no, offset_no
    FROM topic_messages
    WHERE topic = 'itemDetail'
),
last_documents AS (
    SELECT *, json_extract_string(document, '$._id') AS item_id
    FROM (SELECT *, try_cast(value AS JSON) AS document FROM messages)
    WHERE json_type(document, '$._id') = 'VARCHAR' AND json_type(document, '$.type') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT partition_no, offset_no, key AS sent_key, item_id AS key, value
FROM last_documents AS sent
WHERE sent.key IS DISTINCT FROM item_id AND NOT EXISTS (
    FROM messages AS later
    WHERE later.is_delete AND later.key = sent.item_id
        AND [later.offset_no, later.partition_no] > [sent.offset_no, sent.partition_no]
)
