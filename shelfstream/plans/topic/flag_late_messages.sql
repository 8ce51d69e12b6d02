-- The messages sent over ten minutes before the latest time at a lower offset of their partition.
WITH messages AS (
    SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail'
)
SELECT
    partition_no,
    offset_no,
    key,
    sent_at,
    max(sent_at) OVER (PARTITION BY partition_no ORDER BY offset_no) AS high_mark,
    key IS NOT NULL
        AND max(sent_at) OVER (PARTITION BY partition_no, key ORDER BY offset_no) > sent_at
        AS follows_newer
FROM messages
QUALIFY sent_at < high_mark - INTERVAL 10 MINUTES
