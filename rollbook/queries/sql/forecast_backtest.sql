WITH counts AS (
    SELECT state_code, date_trunc('month', registration_date)::DATE AS m, count(*) AS y
    FROM dim_enterprise WHERE state_code IS NOT NULL GROUP BY ALL
),
points AS (
    SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY m) - 1 AS x
    FROM counts WHERE m BETWEEN DATE '2024-04-01' AND DATE '2026-03-01'
),
lines AS (
    SELECT state_code, max(x) AS last_x, max(m) AS last_month, arg_max(y, m) AS naive,
           avg(x) AS mean_x, avg(y) AS mean_y, if(count(*) > 1, regr_slope(y, x), 0) AS slope
    FROM points GROUP BY ALL
),
steps AS (
    SELECT *, mean_y + slope * (last_x + date_diff('month', last_month, m) - mean_x) AS trend
    FROM (SELECT *, unnest(['2026-04-01', '2026-05-01', '2026-06-01'])::DATE AS m FROM lines)
)
SELECT state_code, strftime(m, '%Y-%m') AS period, if(trend < 0.000001, 0, trend) AS forecast,
       coalesce(y, 0) AS actual, naive,
       if(abs(forecast - actual) < 0.000001, 0, abs(forecast - actual)) AS abs_error
FROM steps LEFT JOIN counts USING (state_code, m)
