-- Each key's last item message and its last delete.
WITH messages AS (
    SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail'
)
SELECT partition_no, offset_no, sent_at, key, value
FROM messages
WHERE key IS NOT NULL AND (value IS NULL OR contains(value, '_id'))
QUALIFY row_number() OVER (
    PARTITION BY key, value IS NULL ORDER BY offset_no DESC, partition_no DESC
) = 1
