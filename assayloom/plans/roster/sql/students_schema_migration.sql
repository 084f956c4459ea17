WITH original (column_name, position, row_count, non_null_count, distinct_count) AS (
    SELECT 'id', 1, count(*), count(id), count(DISTINCT id) FROM students
    UNION ALL SELECT 'name', 2, count(*), count(name), count(DISTINCT name) FROM students
    UNION ALL SELECT 'lastname', 3, count(*), count(lastname), count(DISTINCT lastname) FROM students
    UNION ALL SELECT 'age', 4, count(*), count(age), count(DISTINCT age) FROM students
    UNION ALL SELECT 'grade', 5, count(*), count(grade), count(DISTINCT grade) FROM students
    UNION ALL SELECT 'major', 6, count(*), count(major), count(DISTINCT major) FROM students
)
SELECT unnest(['created', 'added', 'dropped']) AS stage, * FROM original
UNION ALL SELECT 'added', 'gpa', 7, count(*), 0, 0 FROM students
UNION ALL SELECT 'added', 'enrollment_year', 8, count(*), 0, 0 FROM students
