-- Each distinct update with the next item message for its product, if that came within an hour.
WITH accepted AS (
    SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition_no, offset_no, sent_at
    FROM topic_messages
    WHERE topic = 'itemDetail' AND contains(try(decode(value)), '_id')
),
matched AS (
    SELECT updates.*, IF(sent_at <= changed_at + INTERVAL 1 HOUR, sent_at, NULL) AS published_at
    FROM (SELECT DISTINCT update_id, PRODUCTID, changed_at FROM product_updates) AS updates
    ASOF LEFT JOIN accepted ON PRODUCTID::VARCHAR = key AND changed_at <= sent_at
)
SELECT
    *,
    CASE
        WHEN PRODUCTID IS NULL OR changed_at IS NULL THEN 'incomplete'
        WHEN published_at IS NULL THEN 'missed'
        ELSE 'published'
    END AS status
FROM matched
