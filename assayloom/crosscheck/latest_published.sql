-- Each order's most recently published result.
SELECT * FROM timed_results
WHERE folded(publish_status) = 'published'
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY as_time(published_at) DESC NULLS LAST, result_id NULLS LAST, arrival_no
) = 1
