-- The stored documents, each replaced by its key's last accepted message.
WITH accepted AS (
    SELECT decode(key) AS key, decode(value) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
),
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT key, coalesce(winners.value, stored.value) AS value
FROM stored_documents AS stored FULL JOIN winners USING (key)
