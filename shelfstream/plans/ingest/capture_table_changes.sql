-- Each key's last upsert or delete, where it differs from what was stored.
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
    CASE
        WHEN stored.value IS NULL THEN 'added'
        WHEN winners.value IS NULL THEN 'deleted'
        ELSE 'replaced'
    END AS change,
    stored.value AS old_value,
    winners.value AS new_value
FROM winners LEFT JOIN stored_documents AS stored USING (key)
WHERE stored.value IS DISTINCT FROM winners.value
