-- Typed rows with their delivery and the greatest load time of the deliveries before it.
WITH cut AS (
    SELECT *, CASE WHEN run_id < '20260615' THEN 1 WHEN run_id < '20260701' THEN 2 ELSE 3 END
               AS delivery
    FROM typed_records
)
SELECT *,
       max(ingested_at) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS watermark,
       coalesce(ingested_at <= watermark, false) AS is_late
FROM cut
