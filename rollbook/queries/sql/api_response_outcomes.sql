WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body_text) THEN body_text END AS body,
           if(json_type(body, '$.records') = 'ARRAY', json_array_length(body, '$.records'),
               0)::BIGINT
               AS n,
           if(json_type(body, '$.total') IN ('BIGINT', 'UBIGINT')
                  OR regexp_full_match(body ->> '$.total', '\d+'),
              coalesce(TRY_CAST(body ->> '$.total' AS BIGINT), 0), 0) AS total
    FROM api_responses
),
judged AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'REQUEST_FAILED'
                   WHEN http_status = 429 THEN 'RATE_LIMITED'
                   WHEN http_status IN (500, 502, 503, 504) THEN 'HTTP_5XX'
                   WHEN http_status >= 400 THEN 'HTTP_CLIENT_ERROR'
                   WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'INVALID_API_RESPONSE'
                   WHEN (body ->> '$.status') IS DISTINCT FROM 'ok' THEN 'API_RESPONSE_ERROR'
                   WHEN n < page_limit AND page_offset + n < total THEN 'SHORT_PAGE' END AS refusal
    FROM parsed
)
SELECT response_id, run_id, source_state, page_offset,
       coalesce(refusal, if(response_id = min(response_id) OVER same, 'ACCEPTED', 'REPEAT'))
           AS outcome,
       if(refusal <> 'SHORT_PAGE', NULL, n) AS record_count,
       if(refusal <> 'SHORT_PAGE', NULL, total) AS source_total
FROM judged
WINDOW same AS (PARTITION BY run_id, source_state, page_offset, refusal)
