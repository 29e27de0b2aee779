WITH source AS (
    SELECT *
    FROM $latest_readings AS r SEMI JOIN $request_windows AS w
        ON r.account_id = w.account_id AND flow_time >= window_start AND flow_time < window_end
)
SELECT * FROM $upserted
