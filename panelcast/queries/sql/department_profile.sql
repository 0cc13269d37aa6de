-- uses: clean_checkins
SELECT department, count(DISTINCT employee_id) AS n_employees, count(*) AS n_meals,
    avg((meal_type = 'au')::INT) AS au_share
FROM clean_checkins
WHERE department IS NOT NULL
GROUP BY department
