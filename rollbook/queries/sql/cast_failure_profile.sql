WITH attempts AS (
    SELECT run_id, source_state,
           unnest(['lg_st_code', 'lg_dt_code', 'pincode', 'registration_date', 'activities'])
               AS column_name,
           unnest([row_order.state, row_order.district, row_order.pincode, row_order.day,
                   row_order.activities]) AS given,
           unnest([state_code IS NULL, district_code IS NULL, pincode IS NULL,
                   registration_date IS NULL, activities IS NULL]) AS is_lost
    FROM typed_records
)
SELECT run_id, source_state, column_name, count(*) AS row_count,
       count(*) - count(given) AS null_rows,
       count(given) FILTER (is_lost) AS failed_rows,
       count(DISTINCT given) FILTER (is_lost) AS failed_values,
       min(given) FILTER (is_lost) AS example
FROM attempts
GROUP BY ALL
