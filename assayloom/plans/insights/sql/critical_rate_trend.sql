WITH daily AS (
    SELECT
        test_type_id, as_time(performed_at)::DATE AS day,
        count(*) AS result_count,
        count(*) FILTER (folded(flag) = 'critical') AS critical_count,
        count(*) FILTER (folded(flag) IN ('abnormal', 'high')) AS abnormal_count
    FROM last_results WHERE day IS NOT NULL GROUP BY ALL
)
SELECT
    d.*,
    sum(w.result_count)::BIGINT AS results_7d,
    sum(w.critical_count) / sum(w.result_count) AS critical_rate_7d,
    sum(w.abnormal_count) / sum(w.result_count) AS abnormal_rate_7d
FROM daily d
JOIN daily w ON w.test_type_id IS NOT DISTINCT FROM d.test_type_id AND d.day - w.day BETWEEN 0 AND 6
GROUP BY ALL
