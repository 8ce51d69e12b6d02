-- The stored documents, each replaced by its key's last valid insert.
WITH inserts AS (
    SELECT doc_id AS key, body, insert_id
    FROM document_inserts
    WHERE doc_id IS NOT NULL AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY insert_id DESC) = 1
)
SELECT key, coalesce(body, value) AS value, insert_id
FROM stored_documents FULL JOIN inserts USING (key)
