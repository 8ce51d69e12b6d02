-- The terms in the name and descriptions of each key's final document.
WITH winners AS (
    SELECT decode(key) AS key, decode(value) AS value
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY offset_no DESC, partition_no DESC) = 1
),
fields AS (
    SELECT
        key,
        try_cast(coalesce(winners.value, stored.value) AS JSON) AS document,
        unnest(['name', 'ShortDescription', 'Description']) AS field
    FROM stored_documents AS stored FULL JOIN winners USING (key)
),
occurrences AS (
    SELECT key, field, unnest(
        regexp_extract_all(lower(json_extract_string(document, '$.' || field)), '[\p{L}\p{M}\p{N}]+')
    ) AS term
    FROM fields
)
SELECT term, key, count(*) AS occurrences, bool_or(field = 'name') AS in_name
FROM occurrences
GROUP BY term, key
