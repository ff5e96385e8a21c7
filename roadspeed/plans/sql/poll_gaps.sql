-- Consecutive polls of an endpoint more than 1.5 poll periods (1800 s) apart.
WITH seq AS (
    SELECT endpoint_id, fetched_at,
           lag(fetched_at) OVER (PARTITION BY endpoint_id ORDER BY fetched_at, poll_id) AS prev_at
    FROM endpoint_polls
), gaps AS (
    SELECT endpoint_id, prev_at AS gap_start, fetched_at AS gap_end,
           CAST(floor(epoch_us(fetched_at - prev_at) / 1000000.0) AS BIGINT) AS gap_seconds
    FROM seq
    WHERE prev_at IS NOT NULL AND epoch_us(fetched_at - prev_at) > 1800 * 1000000
)
SELECT endpoint_id, gap_start, gap_end, gap_seconds,
       CAST(round(gap_seconds / 1200.0) - 1 AS BIGINT) AS missed_polls
FROM gaps
