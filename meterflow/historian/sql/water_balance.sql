WITH sides AS (
    SELECT
        property_id,
        balance_system,
        business_date::DATE AS business_day,
        sum(exact_value) FILTER (lower(trim(balance_in_out, ' ')) = 'in') AS supplied,
        sum(exact_value) FILTER (lower(trim(balance_in_out, ' ')) = 'out') AS drawn
    FROM $sample_rows JOIN $latest_assets USING (itemfqn)
    WHERE utility_type = 'Water' AND property_id IS NOT NULL
        AND lower(trim(balance_in_out, ' ')) IN ('in', 'out')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (supplied, drawn),
    coalesce(supplied, 0)::TEXT::DOUBLE AS gallons_in,
    coalesce(drawn, 0)::TEXT::DOUBLE AS gallons_out,
    (supplied - drawn)::TEXT::DOUBLE AS loss_gallons,
    CASE WHEN supplied > 0 THEN loss_gallons / gallons_in END AS loss_share
FROM sides
