SELECT * FROM $report_read_by_header
