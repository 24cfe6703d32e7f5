WITH RECURSIVE sites AS (
    SELECT DISTINCT permalink,
        rtrim(regexp_replace(regexp_replace(lower(trim(homepage_url, ' ')), '^https?://', ''), '^www\.', ''), '/')
            AS site
    FROM companies WHERE permalink IS NOT NULL
), reach(permalink, other) AS (
    SELECT permalink, permalink FROM sites
    UNION
    SELECT reach.permalink, there.permalink
    FROM reach JOIN sites here ON here.permalink = other JOIN sites there ON there.site = here.site AND here.site <> ''
)
SELECT permalink, min(other) AS entity, count(*) AS entity_size FROM reach GROUP BY ALL
