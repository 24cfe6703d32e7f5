-- uses: dated_companies
WITH parsed AS (
    SELECT *, count(permalink) OVER (PARTITION BY permalink) AS listings,
        CASE WHEN regexp_full_match(founded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND founded_at > '0001'
            THEN try_cast(founded_at AS DATE) END AS founded_on,
        CASE WHEN regexp_full_match(last_funding_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND last_funding_at > '0001'
            THEN try_cast(last_funding_at AS DATE) END AS last_funded_on
    FROM dated_companies
), counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (permalink IS NULL) AS missing_permalink,
        count(*) FILTER (listings > 1) AS repeated_permalink,
        count(*) FILTER (first_funding_at IS NULL) AS missing_first_funding,
        count(*) FILTER (list_count([founded_at, first_funding_at, last_funding_at])
            > list_count([founded_on, funded_on, last_funded_on])) AS invalid_date,
        count(*) FILTER (last_funded_on < funded_on) AS last_before_first,
        count(*) FILTER (funded_on < founded_on) AS funded_before_founded,
        count(*) FILTER (funding_total_usd < 0) AS negative_funding,
        count(*) FILTER (status NOT IN ('operating', 'acquired', 'closed')) AS unknown_status
    FROM parsed
)
SELECT rule_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule_name VALUE failed_rows)
