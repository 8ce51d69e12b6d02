-- Each distinct request with the last item message for its id that was sent by then.
WITH accepted AS (
    SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND contains(try(decode(value)), '_id')
),
published AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY key, sent_at ORDER BY offset_no DESC, partition_no DESC
    ) = 1
)
SELECT request_id, doc_id, requested_at, sent_at, value
FROM (SELECT DISTINCT * FROM lookup_requests)
ASOF LEFT JOIN published ON doc_id = key AND requested_at >= sent_at
