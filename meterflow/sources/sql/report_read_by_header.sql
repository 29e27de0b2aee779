SELECT nullif(COLUMNS(* EXCLUDE (report_id, delivered_at)), '') FROM report_rows
