WITH ranges AS (
    SELECT
        account_id,
        coalesce(start_date, requested_at::DATE - 49) AS first_day,
        coalesce(end_date, requested_at::DATE) AS end_day,
        export_id IN (SELECT export_id FROM $poll_states WHERE state = 'done') AS finished
    FROM export_requests
    WHERE account_id IS NOT NULL AND first_day < end_day
),
days AS (
    SELECT account_id, unnest(range(min(first_day), max(end_day), INTERVAL 1 DAY))::DATE AS day
    FROM ranges
    GROUP BY account_id
),
uncovered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY account_id ORDER BY day))::INT AS stretch
    FROM days ANTI JOIN ranges
        ON days.account_id = ranges.account_id AND finished AND day >= first_day AND day < end_day
)
SELECT account_id, min(day) AS gap_start, max(day) + 1 AS gap_end, count(*)::INT AS gap_days
FROM uncovered
GROUP BY account_id, stretch
