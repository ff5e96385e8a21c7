WITH ok AS (
    SELECT poll_id, endpoint_id, fetched_at, body
    FROM endpoint_polls
    WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL
), seq AS (
    SELECT *, lag(poll_id) OVER w AS previous_poll_id, lag(body) OVER w AS prev_body,
           lag(fetched_at) OVER w AS prev_at
    FROM ok
    WINDOW w AS (PARTITION BY endpoint_id ORDER BY fetched_at, poll_id)
)
SELECT poll_id, endpoint_id, previous_poll_id, body = prev_body AS unchanged,
       CAST(floor(epoch_us(fetched_at - prev_at) / 1000000.0) AS BIGINT) AS seconds_since
FROM seq
WHERE previous_poll_id IS NOT NULL
