WITH payloads AS (
    SELECT
        page_id,
        coalesce(url, '') AS url,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
ranked AS (
    SELECT
        *,
        payload_bytes >= 100 AND rank() OVER copies > 1 AS revisits,
        first_value(page_id) OVER copies AS response
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST, url)
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN response END AS refers_to
FROM ranked
