-- Each key's runs of equal values in time order.
WITH accepted AS (
    SELECT decode(key) AS key, decode(value) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
),
changes AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER in_time AS changed
    FROM accepted
    WINDOW in_time AS (PARTITION BY key ORDER BY sent_at, offset_no, partition_no)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER so_far AS version_no
    FROM changes
    WINDOW so_far AS (PARTITION BY key ORDER BY sent_at, offset_no, partition_no)
)
SELECT
    key,
    version_no,
    value,
    count(*) AS messages,
    min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY key ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY key, version_no, value
