-- The requested ids that are not stored, against the topic's keys and loosely equal stored keys.
WITH missed AS (
    SELECT doc_id, count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested_at
    FROM lookup_requests ANTI JOIN stored_documents ON key = doc_id
    GROUP BY doc_id
),
compared AS (
    SELECT
        *,
        doc_id IN (
            SELECT try(decode(key)) FROM topic_messages
            WHERE topic = 'itemDetail' AND contains(try(decode(value)), '_id')
        ) AS is_published,
        (
            SELECT min(key) FROM stored_documents
            WHERE ltrim(nullif(lower(trim(key, ' ')), ''), '0')
                = ltrim(nullif(lower(trim(doc_id, ' ')), ''), '0')
        ) AS similar_key
    FROM missed
)
SELECT
    doc_id,
    CASE
        WHEN doc_id IS NULL THEN 'null_id'
        WHEN is_published THEN 'not_loaded'
        WHEN similar_key IS NOT NULL THEN 'misspelled'
        ELSE 'unknown'
    END AS cause,
    similar_key,
    requests,
    last_requested_at
FROM compared
