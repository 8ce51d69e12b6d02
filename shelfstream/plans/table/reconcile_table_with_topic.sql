-- Each key's stored value against the values of its accepted messages.
WITH accepted AS (
    SELECT decode(key) AS key, decode(value) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
),
sent AS (
    SELECT
        key,
        list(value ORDER BY offset_no DESC, partition_no DESC) AS newest_first,
        arg_max(partition_no, (offset_no, partition_no)) AS partition_no,
        max(offset_no) AS offset_no
    FROM accepted
    GROUP BY key
)
SELECT
    key,
    CASE
        WHEN value IS NULL THEN 'missing'
        WHEN newest_first IS NULL THEN 'table_only'
        WHEN value = newest_first[1] THEN 'in_sync'
        WHEN list_contains(newest_first, value) THEN 'stale'
        ELSE 'diverged'
    END AS status,
    coalesce(len(newest_first), 0) AS messages,
    partition_no,
    offset_no
FROM stored_documents FULL JOIN sent USING (key)
