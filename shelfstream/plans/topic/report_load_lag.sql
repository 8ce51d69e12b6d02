-- The messages that were waiting at each commit.
SELECT
    commits.batch_id,
    commits.topic,
    commits.partition_no,
    commits.committed_at,
    count(waiting.offset_no) AS backlog,
    min(waiting.sent_at) AS oldest_sent_at
FROM load_checkpoints AS commits
LEFT JOIN topic_messages AS waiting
    ON waiting.topic = commits.topic
    AND waiting.partition_no = commits.partition_no
    AND waiting.offset_no >= commits.next_offset
    AND waiting.sent_at <= commits.committed_at
WHERE commits.committed_at IS NOT NULL
GROUP BY ALL
