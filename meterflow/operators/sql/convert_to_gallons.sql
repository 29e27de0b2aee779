SELECT read_id, meter_id, register_number, read_time, flow_unit AS source_unit,
    gallons::DOUBLE AS gallons
FROM $gallon_reads
