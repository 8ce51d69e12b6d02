-- The priced messages that double or halve their key's previous price.
WITH accepted AS (
    SELECT decode(key) AS key, decode(value) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND key IS NOT NULL AND contains(try(decode(value)), '_id')
),
priced AS (
    SELECT *, try_cast(member AS DOUBLE) AS price
    FROM (SELECT *, json_extract(try_cast(value AS JSON), '$.RegularPrice') AS member FROM accepted)
    WHERE json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND price > 0 AND isfinite(price)
)
SELECT
    partition_no,
    offset_no,
    key,
    sent_at,
    lag(price) OVER (PARTITION BY key ORDER BY offset_no, partition_no) AS old_price,
    price AS new_price
FROM priced
QUALIFY new_price >= 2 * old_price OR new_price <= old_price / 2
