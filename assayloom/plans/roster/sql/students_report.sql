SELECT 'total' AS measure, NULL::TEXT AS label, count(*)::DOUBLE AS value FROM students
UNION ALL SELECT 'grade_a', NULL, count(*) FROM students WHERE grade = 'A'
UNION ALL SELECT DISTINCT 'distinct_major', major, NULL FROM students
UNION ALL SELECT DISTINCT 'distinct_grade', grade, NULL FROM students
UNION ALL SELECT 'per_major', major, count(*) FROM students GROUP BY major
UNION ALL SELECT 'majors_over_one', major, count(*) FROM students GROUP BY major HAVING count(*) > 1
UNION ALL SELECT 'avg_age_per_grade', grade, avg(age) FROM students GROUP BY grade
