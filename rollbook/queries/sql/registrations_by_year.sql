WITH counts AS (
    SELECT year(registration_date)::INTEGER AS registration_year, count(*) AS enterprises
    FROM dim_enterprise WHERE registration_date IS NOT NULL GROUP BY ALL
)
SELECT *, round_even(1000 * (enterprises - lag(enterprises) OVER w) / lag(enterprises) OVER w,
    0) / 10
           AS yoy_change_pct
FROM counts
WINDOW w AS (ORDER BY registration_year)
