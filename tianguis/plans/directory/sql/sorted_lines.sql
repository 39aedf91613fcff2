-- Every line of the download with its fields and its outcome.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
    FROM directory_download
), judged AS (
    SELECT *, CASE
        WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
        WHEN regexp_matches(raw_line, '^\x{FEFF}?estab_id,') THEN 'header'
        WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){14}') THEN 'malformed'
        WHEN NOT regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(coalesce(f[9], ''), ' *[0-9]{1,9} *') OR try_cast(f[9] AS INT) NOT BETWEEN 1 AND 32
            THEN 'bad_state' END AS problem
    FROM split
)
SELECT *, coalesce(problem, CASE WHEN line_id = max(line_id) OVER (PARTITION BY problem, try_cast(f[1] AS BIGINT))
                                 THEN 'loaded' ELSE 'superseded' END) AS outcome
FROM judged
