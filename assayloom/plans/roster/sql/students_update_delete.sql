SELECT * FROM (
    SELECT
        id, name, lastname,
        if(major = 'Statistics', age + 1, age) AS age,
        if(name = 'James', 'A', grade) AS grade,
        major
    FROM students
)
WHERE lastname IS DISTINCT FROM 'Smith' AND (age >= 19 OR age IS NULL)
