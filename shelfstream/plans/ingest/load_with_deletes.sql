-- The stored documents after each key's last upsert or delete.
WITH messages AS (
    SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail'
),
winners AS (
    SELECT * FROM messages
    WHERE key IS NOT NULL AND (value IS NULL OR contains(value, '_id'))
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT
    key,
    coalesce(winners.value, stored.value) AS value,
    CASE
        WHEN offset_no IS NULL THEN 'stored'
        WHEN stored.value IS NULL THEN 'added'
        ELSE 'replaced'
    END AS origin
FROM stored_documents AS stored FULL JOIN winners USING (key)
WHERE offset_no IS NULL OR winners.value IS NOT NULL
