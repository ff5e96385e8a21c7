-- Payloads, compared as bytes, held by two or more distinct message ids.
WITH ids AS (
    SELECT DISTINCT value, message_id, publish_time FROM feed_messages
), groups AS (
    SELECT value,
           arg_min(message_id, (publish_time, message_id)) AS first_message_id,
           list_sort(list(DISTINCT message_id)) AS message_ids,
           count(DISTINCT message_id) AS n_ids,
           min(publish_time) AS first_publish,
           max(publish_time) AS last_publish,
           CAST(octet_length(value) AS BIGINT) AS payload_bytes
    FROM ids
    GROUP BY value
)
SELECT first_message_id, message_ids, n_ids, first_publish, last_publish, payload_bytes
FROM groups
WHERE n_ids >= 2
