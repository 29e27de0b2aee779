WITH limits AS (
    SELECT
        itemfqn,
        CASE
            WHEN regexp_full_match(min_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(min_value AS DECIMAL(20, 6)) IS NOT NULL
            THEN try_cast(min_value AS DOUBLE)
        END AS lowest,
        CASE
            WHEN regexp_full_match(max_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(max_value AS DECIMAL(20, 6)) IS NOT NULL
            THEN try_cast(max_value AS DOUBLE)
        END AS highest
    FROM $latest_assets
)
SELECT
    itemfqn,
    business_date::DATE AS business_day,
    count(*) AS samples,
    min(tag_value) AS low_value,
    max(tag_value) AS high_value,
    sum((tag_value < lowest)::INT)::BIGINT AS below_min,
    sum((tag_value > highest)::INT)::BIGINT AS above_max
FROM $sample_rows LEFT JOIN limits USING (itemfqn)
GROUP BY ALL
