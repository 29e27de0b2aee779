SELECT request_id, window_no, window_start, window_end
FROM $request_windows
WHERE time_unit = 'DAY'
