WITH poor_weeks AS (
    SELECT *, lag(week_start) OVER (PARTITION BY account_id ORDER BY week_start) AS week_before
    FROM $read_success_rate
    WHERE success_rate < 0.98
),
runs AS (
    SELECT
        *,
        max(week_start) FILTER (week_before IS DISTINCT FROM week_start - 7)
            OVER (PARTITION BY account_id ORDER BY week_start) AS start_date
    FROM poor_weeks
)
SELECT account_id, start_date, (7 * count(*))::INT AS amount, 'DAY' AS time_unit,
    false AS in_parallel, sum(expected_readings - filled_readings)::BIGINT AS missing_readings
FROM runs
GROUP BY account_id, start_date
