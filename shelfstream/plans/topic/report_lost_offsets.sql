-- The gap before each message: back to the message before it, or else to the resume point.
WITH resume AS (
    SELECT topic, partition_no, arg_max(next_offset, batch_id) AS resume_at
    FROM load_checkpoints
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT
        topic,
        partition_no,
        resume_at,
        coalesce(lag(offset_no) OVER in_partition + 1, resume_at) AS first_missing,
        offset_no - 1 AS last_missing
    FROM topic_messages LEFT JOIN resume USING (topic, partition_no)
    WINDOW in_partition AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
SELECT
    topic,
    partition_no,
    first_missing,
    last_missing,
    last_missing - first_missing + 1 AS missing,
    CASE
        WHEN resume_at > last_missing THEN 0
        WHEN resume_at > first_missing THEN last_missing - resume_at + 1
        ELSE missing
    END AS unread
FROM gaps
WHERE first_missing <= last_missing
