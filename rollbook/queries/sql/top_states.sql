SELECT (row_number() OVER (ORDER BY count(*) DESC, state_name))::INTEGER AS rank_no, state_name,
       count(*) AS enterprises
FROM dim_enterprise
WHERE state_name IS NOT NULL
GROUP BY state_name
QUALIFY rank_no <= 10
