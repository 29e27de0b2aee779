-- The archive with its dates and value parsed, and that value once more as an exact decimal.
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(business_date, '\d\d/\d\d?/\d{4} \d\d:\d\d')
            THEN try_strptime(business_date, '%m/%d/%Y %H:%M')
        END AS business_date,
        CASE WHEN exact_value IS NOT NULL THEN try_cast(tag_value AS DOUBLE) END AS tag_value,
        CASE WHEN regexp_full_match(data_load_date, '\d\d-\d\d-\d{4}')
            THEN try_strptime(data_load_date, '%d-%m-%Y')::DATE
        END AS data_load_date
    )
FROM (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(tag_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(tag_value AS DECIMAL(20, 6)) IS NOT NULL
            THEN try_cast(tag_value AS DECIMAL(32, 18))
        END AS exact_value
    FROM historian_rows
)
