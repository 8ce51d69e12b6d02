-- The stored documents after the accepted messages from each partition's resume point on.
WITH accepted AS (
    SELECT decode(key) AS key, decode(value) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
),
resume AS (
    SELECT topic, partition_no, arg_max(next_offset, batch_id) AS resume_at
    FROM load_checkpoints
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
),
winners AS (
    SELECT accepted.*
    FROM accepted LEFT JOIN (FROM resume WHERE topic = 'itemDetail') USING (partition_no)
    WHERE resume_at IS NULL OR offset_no >= resume_at
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT key, coalesce(winners.value, stored.value) AS value, partition_no, offset_no
FROM stored_documents AS stored FULL JOIN winners USING (key)
