WITH counts AS (
    SELECT state_code, nic_code, year(registration_date)::INTEGER AS registration_year,
           count(*) AS enterprises
    FROM dim_enterprise JOIN bridge_enterprise_activity USING (enterprise_key)
    WHERE state_code IS NOT NULL AND registration_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(registration_year) OVER w AS previous_year,
       round_even(1000 * (enterprises - lag(enterprises) OVER w) / lag(enterprises) OVER w, 0) / 10
           AS yoy_change_pct
FROM counts
WINDOW w AS (PARTITION BY state_code, nic_code ORDER BY registration_year)
