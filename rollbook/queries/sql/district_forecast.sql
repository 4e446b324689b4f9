WITH points AS (
    SELECT state_code, district_code, date_trunc('month', registration_date) AS m, count(*) AS y,
           row_number() OVER (PARTITION BY state_code, district_code ORDER BY m) - 1 AS x
    FROM dim_enterprise
    WHERE state_code IS NOT NULL AND district_code IS NOT NULL
      AND registration_date >= DATE '2024-08-01'
    GROUP BY state_code, district_code, m
),
lines AS (
    SELECT state_code, district_code, count(*) AS n, max(m) AS last_month, avg(x) AS mean_x,
           avg(y) AS mean_y, if(count(*) > 1, regr_slope(y, x), 0) AS slope
    FROM points GROUP BY ALL
),
steps AS (
    SELECT *, mean_y + slope * (n - 1 + months_ahead - mean_x) AS y
    FROM (SELECT *, unnest([1, 2, 3]) AS months_ahead FROM lines)
)
SELECT state_code, district_code, months_ahead,
       strftime(last_month + to_months(months_ahead), '%Y-%m') AS period,
       n::INTEGER AS history_months, if(y < 0.000001, 0, y) AS forecast
FROM steps
