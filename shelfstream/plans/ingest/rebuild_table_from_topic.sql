-- Each key's last accepted message among those sent before the restore time.
WITH accepted AS (
    SELECT decode(key) AS key, decode(value) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
)
SELECT key, value, sent_at, count(*) OVER (PARTITION BY key) AS writes
FROM accepted
WHERE sent_at < TIMESTAMP '2024-03-16'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY offset_no DESC, partition_no DESC) = 1
