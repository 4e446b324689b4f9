SELECT run_id, count(*) AS raw_rows,
       (SELECT count(*) FROM bronze_records x WHERE x.run_id = r.run_id) AS bronze_rows,
       (SELECT count(*) FROM rejected_names x WHERE x.run_id = r.run_id) AS rejected_rows,
       (SELECT count(*) FROM named_records x WHERE x.run_id = r.run_id)
           - (SELECT count(*) FROM silver_enterprises x WHERE x.run_id = r.run_id)
               AS superseded_rows,
       (SELECT count(*) FROM silver_enterprises x WHERE x.run_id = r.run_id) AS silver_rows,
       (SELECT count(*) FROM fct_registrations x WHERE x.run_id = r.run_id) AS fact_rows
FROM raw_records r
GROUP BY run_id
