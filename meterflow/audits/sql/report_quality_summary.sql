WITH marked AS (
    SELECT
        *,
        blank_column IS NULL AND parsed_flow IS NOT NULL AND parsed_time IS NOT NULL
            AND parsed_rate IS NOT NULL AS usable,
        (account_id, location_name, parsed_time) AS reading_key
    FROM $judged_rows
)
SELECT
    report_id,
    count(*) AS total_rows,
    count(blank_column) AS incomplete_rows,
    count(*) FILTER (blank_column IS NULL AND NOT usable) AS invalid_rows,
    count(*) FILTER (usable) - count(DISTINCT reading_key) FILTER (usable) AS duplicate_rows,
    count(DISTINCT reading_key) FILTER (usable) AS loaded_rows,
    count(*) FILTER (usable AND blank_rate) AS defaulted_rows,
    min(parsed_time) FILTER (usable) AS first_time,
    max(parsed_time) FILTER (usable) AS last_time
FROM marked
GROUP BY report_id
