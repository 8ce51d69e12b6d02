-- Per key, the latest of its stored document, its last message and its last insert.
WITH accepted AS (
    SELECT decode(key) AS key, decode(value) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
),
inserts AS (
    SELECT doc_id AS key, body, insert_id, inserted_at, count(*) OVER (PARTITION BY doc_id) AS writes
    FROM document_inserts
    WHERE doc_id IS NOT NULL AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY insert_id DESC) = 1
),
candidates AS (
    SELECT key, value, 'base' AS origin, NULL::TIMESTAMP AS written_at, 1 AS writes
    FROM stored_documents
    UNION ALL
    SELECT key, body, 'insert', inserted_at, writes FROM inserts
    UNION ALL
    SELECT key, value, 'topic', sent_at, count(*) OVER (PARTITION BY key) FROM accepted
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT key, value, origin, written_at, (sum(writes) OVER (PARTITION BY key) - 1)::BIGINT AS superseded
FROM candidates
QUALIFY row_number() OVER (PARTITION BY key ORDER BY written_at DESC NULLS LAST, origin) = 1
