WITH entries (panel, label, counts) AS (
    SELECT
        'critical_split',
        if(
            folded(flag) = 'critical' OR number < not_nan(critical_min) OR number > not_nan(critical_max),
            'critical', 'not_critical'
        ),
        true
    FROM latest_published
    UNION ALL SELECT 'publish_status', folded(publish_status), true FROM latest_published
    UNION ALL SELECT 'order_status', folded(order_status), true FROM latest_published
    UNION ALL
    SELECT 'orders_per_staff', coalesce(trimmed(performed_by_name), 'Unknown'), order_id IS NOT NULL
    FROM latest_published
),
binned AS (
    SELECT low, span, if(span = 0, 0, least(floor(20 * (x - low) / span), 19))::INT AS bin
    FROM (
        SELECT turnaround_minutes AS x, min(x) OVER () AS low, max(x) OVER () - low AS span
        FROM latest_published WHERE turnaround_minutes IS NOT NULL
    )
)
SELECT panel, label, count(*) FILTER (counts) AS total, NULL::DOUBLE AS bin_low, NULL::DOUBLE AS bin_high
FROM entries GROUP BY ALL
UNION ALL
SELECT 'turnaround', bin::TEXT, count(*), low + bin * span / 20, low + (bin + 1) * span / 20 FROM binned GROUP BY ALL
