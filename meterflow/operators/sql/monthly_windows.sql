WITH backfill_requests AS (
    SELECT * REPLACE (false AS in_parallel) FROM main.backfill_requests WHERE time_unit = 'MONTH'
)
SELECT request_id, window_no, window_start, window_end FROM $request_windows
