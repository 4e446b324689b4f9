-- The records of each stored file as lists of values; the header has row_no 1.
WITH tokens AS (
    SELECT file_uri, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT file_uri,
                 regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''),
                                    '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,|[\r\n]+|$)') AS found
          FROM stored_files)
),
cells AS (
    SELECT file_uri, place, token,
           regexp_extract(token, '^(?:"((?:[^"]|"")*)"?)?([^,\r\n]*)(,?)',
                          ['quoted', 'plain', 'comma']) AS cell
    FROM tokens
),
placed AS (
    SELECT *, count(*) FILTER (cell.comma = '') OVER (
        PARTITION BY file_uri ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS line
    FROM cells
)
SELECT file_uri, row_number() OVER (PARTITION BY file_uri ORDER BY line) AS row_no,
       list(nullif(nullif(replace(cell.quoted, '""', '"') || cell.plain, ''), 'NULL')
           ORDER BY place) AS f
FROM placed
GROUP BY file_uri, line
HAVING bool_or(regexp_matches(token, '[^\r\n]'))
