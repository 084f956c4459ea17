SELECT
    name AS test_name,
    count(DISTINCT result_id) AS result_count,
    round_even(avg(is_published::INT) * 100 * 100, 0) / 100 AS published_rate_pct,
    round_even(sum(as_money(value))::DOUBLE / count(number) * 100, 0) / 100 AS avg_numeric_value,
    round_even(avg(if(lower(flag) = 'critical', 1, 0)) * 100 * 100, 0) / 100 AS critical_rate_pct
FROM timed_results
LEFT JOIN test_types USING (test_type_id)
GROUP BY name
