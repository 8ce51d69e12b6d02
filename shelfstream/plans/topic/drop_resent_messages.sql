-- The messages that do not repeat their key's previous value within ten minutes.
WITH messages AS (
    SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail'
)
SELECT partition_no, offset_no, sent_at, key, value
FROM messages
WINDOW of_key AS (PARTITION BY key ORDER BY offset_no, partition_no)
QUALIFY key IS NULL
    OR row_number() OVER of_key = 1
    OR value IS DISTINCT FROM lag(value) OVER of_key
    OR abs(epoch_us(sent_at) - epoch_us(lag(sent_at) OVER of_key)) > 600000000
