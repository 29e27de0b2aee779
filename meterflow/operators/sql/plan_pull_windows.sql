SELECT request_id, window_no, window_start, window_end,
    if(time_unit = 'DAY', 'rolling-report.csv', 'monthly-report-from-' || window_start || '.csv')
        AS report_name
FROM $request_windows
