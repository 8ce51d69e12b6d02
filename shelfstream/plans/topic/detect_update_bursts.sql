-- Each key's sessions of three or more messages; a pause of over 30 minutes ends a session.
WITH accepted AS (
    SELECT decode(key) AS key, decode(value) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
),
paused AS (
    SELECT
        *,
        sent_at > lag(sent_at) OVER (PARTITION BY key ORDER BY sent_at) + INTERVAL 30 MINUTES AS opens
    FROM accepted
),
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY key ORDER BY sent_at) AS session_no
    FROM paused
)
SELECT
    key,
    min(sent_at) AS started_at,
    max(sent_at) AS ended_at,
    count(*) AS messages,
    count(DISTINCT value) AS distinct_values
FROM sessions
GROUP BY key, session_no
HAVING count(*) >= 3
