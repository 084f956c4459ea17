-- Result rows with their number, their waiting times and whether they are published.
SELECT
    *,
    as_number(value) AS number,
    (epoch_us(as_time(doctor_reviewed_at)) - epoch_us(as_time(performed_at))) / 1e6 / 3600 AS hours_to_review,
    (epoch_us(as_time(published_at)) - epoch_us(as_time(performed_at))) / 1e6 / 3600 AS hours_to_publish,
    (epoch_us(as_time(performed_at)) - epoch_us(as_time(ordered_at))) / 1e6 / 60 AS turnaround_minutes,
    coalesce(lower(publish_status) = 'published', false) OR as_time(published_at) IS NOT NULL AS is_published
FROM lab_results
