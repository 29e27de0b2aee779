SELECT
    floor((valid_from::DATE - flow_time::DATE) / 7)::BIGINT AS weeks_late,
    count(*) FILTER (version_no = 1) AS first_deliveries,
    count(*) FILTER (version_no > 1) AS corrections
FROM $reading_revision_history
GROUP BY ALL
