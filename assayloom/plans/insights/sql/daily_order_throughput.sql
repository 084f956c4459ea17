WITH updates AS (
    SELECT order_id, patch_id, folded(status) AS state, sent_at::DATE AS sent
    FROM record_patches WHERE entity = 'order' AND order_id IS NOT NULL AND trimmed(status) <> ''
), days AS (
    SELECT unnest(generate_series(min(sent), max(sent), INTERVAL 1 DAY))::DATE AS day FROM updates
), closing AS (
    SELECT day, arg_max(state, patch_id) AS today, arg_max(state, patch_id) FILTER (sent < day) AS yesterday
    FROM days JOIN updates ON sent <= day GROUP BY day, order_id
)
SELECT day, state AS status, count(*) FILTER (today = state) AS order_count,
    count(*) FILTER (today = state AND yesterday IS DISTINCT FROM state) AS entered_count,
    count(*) FILTER (yesterday = state AND today <> state) AS left_count
FROM closing, (SELECT DISTINCT state FROM updates) GROUP BY day, state
