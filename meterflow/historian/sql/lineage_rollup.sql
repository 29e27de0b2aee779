WITH placed AS (
    SELECT itemfqn, balance_stage, exact_value, [
        trim(piece, ' ')
        FOR piece IN string_split(coalesce(lineage, ''), '/') IF trim(piece, ' ') <> ''
    ] AS pieces
    FROM $sample_rows LEFT JOIN $latest_assets USING (itemfqn)
),
levels AS (
    SELECT *, unnest(if(len(pieces) = 0, [0], generate_series(1, len(pieces))))::INT AS depth
    FROM placed
)
SELECT
    coalesce(array_to_string(pieces[:depth], '/'), '') AS node,
    balance_stage,
    depth,
    count(DISTINCT itemfqn) AS tags,
    count(*) AS samples,
    sum(exact_value)::TEXT::DOUBLE AS total_value
FROM levels
GROUP BY ALL
