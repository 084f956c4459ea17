-- Each distinct response with its shape and the list of its records.
SELECT
    payload_id, run_no, dataset, fetched_at, shape,
    list_filter(
        CASE shape
            WHEN 'array' THEN json_extract(document, '$[*]')
            WHEN 'results' THEN json_extract(document, '$.results[*]')
            WHEN 'data' THEN json_extract(document, '$.data[*]')
            WHEN 'object' THEN [document]
            ELSE []
        END,
        lambda item: json_type(item) = 'OBJECT'
    ) AS records
FROM (
    SELECT
        *,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'refused'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) = 'ARRAY' THEN 'array'
            WHEN json_type(document) <> 'OBJECT' THEN 'scalar'
            WHEN ends_with(dataset, '_feed') AND json_type(document, '$.results') = 'ARRAY' THEN 'results'
            WHEN json_type(document, '$.data') = 'ARRAY' THEN 'data'
            ELSE 'object'
        END AS shape
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS document FROM api_payloads)
)
