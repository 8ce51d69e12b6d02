-- Totals per partition of the item topic, with the key that has the most messages there.
WITH messages AS (
    SELECT *, count(DISTINCT partition_no) OVER (PARTITION BY key) AS partitions
    FROM topic_messages
    WHERE topic = 'itemDetail'
),
totals AS (
    SELECT
        topic,
        partition_no,
        count(*) AS messages,
        coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
        count(DISTINCT key) AS keys,
        count(DISTINCT key) FILTER (partitions > 1) AS split_keys
    FROM messages
    GROUP BY topic, partition_no
),
busiest AS (
    SELECT partition_no, try(decode(key)) AS busiest_key, count(*) AS busiest_key_messages
    FROM messages
    WHERE key IS NOT NULL
    GROUP BY partition_no, key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY count(*) DESC, key) = 1
)
SELECT totals.*, busiest_key, busiest_key_messages
FROM totals LEFT JOIN busiest USING (partition_no)
