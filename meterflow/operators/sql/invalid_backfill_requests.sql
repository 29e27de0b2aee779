SELECT
    *,
    CASE
        WHEN start_date IS NULL THEN 'no_start_date'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN coalesce(time_unit, '') NOT IN ('DAY', 'MONTH') THEN 'unknown_unit'
        WHEN time_unit = 'DAY' AND in_parallel THEN 'parallel_needs_months'
        WHEN if(
            time_unit = 'DAY',
            ceil(amount / 7) * 7 > DATE '9999-12-31' - start_date,
            amount >= date_diff('month', start_date, DATE '9999-12-31')
        ) THEN 'past_the_calendar'
    END AS reason
FROM backfill_requests
WHERE reason IS NOT NULL
