SELECT meter_id, slot + INTERVAL 15 MINUTES AS gap_start, next_slot AS gap_end,
    steps - 1 AS missing_readings
FROM $quarter_hour_steps
WHERE steps > 1
