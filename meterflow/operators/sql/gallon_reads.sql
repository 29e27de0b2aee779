-- Each radio read of a known unit once, with its flow in exact gallons.
SELECT DISTINCT
    *,
    flow * CASE flow_unit WHEN 'Gallons' THEN 1 WHEN 'Liters' THEN 0.264172 ELSE 7.480519 END
        AS gallons
FROM endpoint_reads
WHERE flow_unit IN ('Gallons', 'Liters', 'Cubic_Feet')
