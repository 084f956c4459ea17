SELECT
    'continued' AS stage, max(s.id) OVER () + row_number() OVER (ORDER BY s.id) AS id,
    name, lastname, age, grade, major
FROM students s
UNION ALL
SELECT 'restarted', row_number() OVER (ORDER BY id), name, lastname, age, grade, major FROM students
