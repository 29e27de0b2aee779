-- The windows of each valid backfill request, stepped through one at a time.
WITH RECURSIVE requests AS (
    SELECT
        request_id,
        account_id,
        time_unit,
        start_date,
        if(time_unit = 'DAY', INTERVAL 7 DAYS, INTERVAL 1 MONTH) AS step,
        (start_date + if(time_unit = 'DAY', to_days(amount), to_months(amount)))::DATE
            + if(in_parallel, 1, 0) AS stop_date
    FROM backfill_requests
    WHERE time_unit = 'MONTH' OR (time_unit = 'DAY' AND in_parallel IS NOT TRUE)
),
windows AS (
    SELECT *, 1 AS window_no, start_date AS window_start FROM requests WHERE start_date < stop_date
    UNION ALL
    SELECT * REPLACE (window_no + 1 AS window_no, (window_start + step)::DATE AS window_start)
    FROM windows
    WHERE window_start + step < stop_date
)
SELECT *, (window_start + step)::DATE AS window_end FROM windows
