WITH lines AS (
    SELECT area_code, indicator, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(ltrim(csv_text, chr(65279) || chr(13) || chr(10)), '\r?\n') AS lines
        FROM static_series_files)
), fields AS (
    SELECT *, trim(split_part(line, ',', 1), '"') AS date_text,
        trim(regexp_replace(line[instr(line, ',') + 1:], '^"(.*)"$', '\1'), ' ') AS value_text
    FROM lines
    WHERE line_no > 1 AND regexp_full_match(line, '([0-9/-]+|"[0-9/-]+"),([^",\r]*|"([^"]|"")*")')
)
SELECT area_code, indicator, try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y'])::DATE AS observation_date,
    CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(value_text AS DOUBLE)) THEN try_cast(value_text AS DOUBLE) END AS value
FROM fields
WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND year(observation_date) > 0
QUALIFY line_no = max(line_no) OVER (PARTITION BY area_code, indicator, observation_date)
