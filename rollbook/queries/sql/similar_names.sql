WITH counts AS (
    SELECT pincode, name, count(*) AS n FROM folded_enterprises WHERE length(name) >= 8 GROUP BY ALL
)
SELECT pincode, a.name AS name_a, b.name AS name_b, a.n AS enterprises_a, b.n AS enterprises_b
FROM counts a JOIN counts b USING (pincode)
WHERE a.name < b.name AND levenshtein(a.name, b.name) = 1
