WITH points AS (SELECT *, row_number() OVER (ORDER BY period) - 1 AS x FROM registrations_by_month),
line AS (
    SELECT max(x) AS last_x, (max(period) || '-01')::DATE AS last_month, avg(x) AS mean_x,
           avg(enterprises) AS mean_y, if(count(*) > 1, regr_slope(enterprises, x), 0) AS slope
    FROM points HAVING count(*) > 0
)
SELECT period, enterprises, false AS projected FROM points
UNION ALL
SELECT strftime(last_month + to_months(step), '%Y-%m'),
       round_even(round(greatest(mean_y + slope * (last_x + step - mean_x), 0), 8), 0)::BIGINT, true
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM line)
