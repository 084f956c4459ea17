SELECT
    result_id, patient_user_id, test_type_id, moment AS performed_at,
    row_number() OVER series AS series_no,
    number AS value,
    lag(number) OVER series AS previous_value,
    number - lag(number) OVER series AS value_change,
    (epoch_us(moment) - epoch_us(lag(moment) OVER series)) / 1e6 / 3600 AS hours_since_previous
FROM (SELECT *, as_time(performed_at) AS moment, as_number(value) AS number FROM last_results)
WHERE patient_user_id IS NOT NULL AND test_type_id IS NOT NULL AND moment IS NOT NULL AND number IS NOT NULL
WINDOW series AS (PARTITION BY patient_user_id, test_type_id ORDER BY moment, result_id)
