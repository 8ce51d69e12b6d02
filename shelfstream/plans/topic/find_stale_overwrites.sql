-- Each key's last message by position against its last by time.
WITH messages AS (
    SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail'
),
accepted AS (
    SELECT * FROM messages WHERE key IS NOT NULL AND contains(value, '_id')
),
stored AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY offset_no DESC, partition_no DESC) = 1
),
newest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY key ORDER BY sent_at DESC, offset_no DESC, partition_no DESC
    ) = 1
)
SELECT
    key,
    stored.partition_no AS stored_partition_no,
    stored.offset_no AS stored_offset_no,
    stored.sent_at AS stored_sent_at,
    newest.partition_no AS newest_partition_no,
    newest.offset_no AS newest_offset_no,
    newest.sent_at AS newest_sent_at
FROM stored JOIN newest USING (key)
WHERE stored.sent_at < newest.sent_at AND stored.value != newest.value
