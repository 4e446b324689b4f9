WITH loads AS (
    SELECT * FROM named_records
    QUALIFY row_number() OVER (PARTITION BY enterprise_key, ingested_at ORDER BY recency DESC) = 1
),
moves AS (
    SELECT * FROM loads
    QUALIFY (pincode, communication_address) IS DISTINCT FROM
        lag((pincode, communication_address)) OVER (PARTITION BY enterprise_key
            ORDER BY ingested_at)
)
SELECT enterprise_key, (row_number() OVER w)::INTEGER AS version_no, pincode, communication_address,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM moves
WINDOW w AS (PARTITION BY enterprise_key ORDER BY ingested_at)
