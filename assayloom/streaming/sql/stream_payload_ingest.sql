SELECT
    dataset, run_no,
    count(*) AS payload_count,
    count(*) FILTER (shape IN ('refused', 'malformed', 'scalar')) AS quarantined_count,
    sum(len(records))::BIGINT AS record_count,
    max(fetched_at) AS last_fetched_at
FROM opened_responses
GROUP BY ALL
