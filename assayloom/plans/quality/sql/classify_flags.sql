WITH ruled AS (
    SELECT
        arrival_no, value, as_number(value) AS v,
        CASE
            WHEN name LIKE '%glucose%' THEN (1, v BETWEEN 70 AND 99, v <= 180)
            WHEN name LIKE '%a1c%' THEN (2, v < 5.7, v < 10)
            WHEN name LIKE '%ldl%' THEN (3, v < 100, v < 190)
            WHEN name LIKE '%hdl%' THEN (4, v >= 40, v >= 25)
            WHEN name LIKE '%trig%' THEN (5, v < 150, v < 500)
            WHEN name LIKE '%cholesterol%' AND name LIKE '%total%' THEN (6, v < 200, v < 300)
            WHEN name LIKE '%creatinine%' THEN (7, v BETWEEN 0.6 AND 1.3, v < 3)
            WHEN name LIKE '%bun%' THEN (8, v BETWEEN 7 AND 20, v < 60)
            WHEN name LIKE '%wbc%' THEN (9, v BETWEEN 4 AND 11, v < 25)
            WHEN regexp_matches(name, 'hemoglobin|hgb') THEN (10, v BETWEEN 12 AND 17.5, v < 20)
            WHEN name LIKE '%protein%' AND name LIKE '%urine%' THEN (11, v < 15, v < 200)
            WHEN regexp_matches(name, 'covid|flu|rapid') THEN (12, value = 'Negative', value <> 'Negative')
            ELSE (13, true, false)
        END AS rule
    FROM (SELECT *, lower(test_name) AS name FROM lab_results)
)
SELECT
    arrival_no, rule[1] AS rule_no,
    CASE WHEN rule[2] THEN 'normal' WHEN rule[3] THEN 'abnormal' WHEN NOT rule[3] THEN 'critical' END AS rule_flag
FROM ruled
