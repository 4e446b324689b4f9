WITH counts AS (
    SELECT strftime(registration_date, '%Y-%m') AS period, count(*) AS enterprises
    FROM dim_enterprise WHERE registration_date >= DATE '2024-08-01' GROUP BY ALL
)
SELECT *, round_even(1000 * (enterprises - lag(enterprises) OVER w) / lag(enterprises) OVER w,
    0) / 10
           AS mom_change_pct
FROM counts
WINDOW w AS (ORDER BY period)
