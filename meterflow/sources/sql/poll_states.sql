-- Each poll once, with the state it reports (null if the poll failed) and its report's address.
SELECT DISTINCT
    export_id,
    poll_no,
    polled_at,
    CASE WHEN http_status = 200 AND json_valid(reply) THEN reply ->> 'state' END AS state,
    CASE WHEN json_valid(reply) THEN reply ->> 'reportUrl' END AS report_url
FROM export_polls
