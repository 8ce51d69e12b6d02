-- Totals per topic and hour. Bytes are searched in hex, where 5F6964 is _id, as some are no UTF-8.
SELECT
    topic,
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (key IS NULL) AS null_keys,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value IS NULL OR NOT regexp_matches(hex(value), '^(..)*5F6964')) AS filtered_out,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM topic_messages
GROUP BY ALL
