SELECT state_code, strftime(registration_date, '%Y-%m') AS period, count(*) AS enterprises
FROM silver_enterprises
WHERE state_code IS NOT NULL AND registration_date IS NOT NULL
GROUP BY ALL
