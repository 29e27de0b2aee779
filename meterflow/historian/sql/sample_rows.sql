-- The archive row that gives each sample: the one with the greatest value, then the greatest text.
SELECT *
FROM $parsed_archive
WHERE regexp_matches(itemfqn, '[^\p{Z}\t-\r\x1c-\x1f\x85]')
    AND business_date IS NOT NULL AND exact_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY itemfqn, business_date,
        if(regexp_matches(register_number, '[^\p{Z}\t-\r\x1c-\x1f\x85]'), register_number, NULL)
    ORDER BY
        exact_value DESC, plant_id DESC, quality DESC, short_name DESC, utc_text DESC,
        data_load_date DESC, encoder_read DESC, register_resolution DESC, endpoint_status DESC,
        battery_level DESC, signal_strength DESC, current_leak_start_date DESC,
        current_leak_rate DESC, register_number DESC, meter_sn DESC
) = 1
