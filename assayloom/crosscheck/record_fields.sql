-- Each record with a map from its trimmed, lower-cased field names to their texts.
SELECT
    payload_id, run_no, dataset, position,
    map_from_entries(list_transform(list_distinct(json_keys(record)), lambda name: (
        folded(name),
        CASE json_type(record -> name)
            WHEN 'DOUBLE' THEN regexp_replace(record ->> name, '\.0$', '')
            ELSE record ->> name
        END
    ))) AS fields
FROM (
    SELECT *, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS position
    FROM opened_responses
)
