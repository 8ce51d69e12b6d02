-- For each distinct request, its id's last accepted message or else its stored document.
WITH winners AS (
    SELECT decode(key) AS key, decode(value) AS value
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY offset_no DESC, partition_no DESC) = 1
),
loaded AS (
    SELECT key, coalesce(winners.value, stored.value) AS value
    FROM stored_documents AS stored FULL JOIN winners USING (key)
)
SELECT DISTINCT request_id, doc_id, key IS NOT NULL AS found, value
FROM lookup_requests LEFT JOIN loaded ON key = doc_id
