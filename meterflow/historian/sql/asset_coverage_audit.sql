WITH archive AS $parsed_archive,
tags AS (
    SELECT itemfqn FROM archive UNION SELECT itemfqn FROM assets WHERE utility_type = 'Water'
),
counted AS (
    SELECT
        itemfqn,
        (SELECT count(*) FROM archive WHERE archive.itemfqn = tags.itemfqn) AS data_rows,
        (SELECT count(*) FROM assets WHERE assets.itemfqn = tags.itemfqn) AS asset_rows,
        (SELECT max(business_date) FROM archive WHERE archive.itemfqn = tags.itemfqn) AS last_seen
    FROM tags
    WHERE regexp_matches(itemfqn, '[^\p{Z}\t-\r\x1c-\x1f\x85]')
)
SELECT
    *,
    CASE
        WHEN asset_rows = 0 THEN 'no_asset'
        WHEN data_rows = 0 THEN 'no_data'
        WHEN asset_rows > 1 THEN 'several_assets'
        ELSE 'ok'
    END AS finding
FROM counted
