-- Result rows with the reason, if any, for which they are critical.
SELECT
    *,
    CASE
        WHEN lower(result_type) = 'numeric' AND number < not_nan(critical_min) THEN 'below'
        WHEN lower(result_type) = 'numeric' AND number > not_nan(critical_max) THEN 'above'
        WHEN folded(flag) = 'critical' THEN 'flagged'
    END AS reason
FROM timed_results
