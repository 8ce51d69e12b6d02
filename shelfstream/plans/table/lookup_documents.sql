-- The stored document for each distinct request.
SELECT DISTINCT request_id, doc_id, key IS NOT NULL AS found, value
FROM lookup_requests LEFT JOIN stored_documents ON key = doc_id
