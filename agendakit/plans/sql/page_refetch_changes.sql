-- Stored pages fetched at least twice and whether their content changed.
SELECT agency, page_key, min(kind) AS kind, count(*)::BIGINT AS fetches, count(DISTINCT html)::BIGINT AS versions,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched, count(DISTINCT html) > 1 AS changed
FROM html_pages GROUP BY agency, page_key HAVING count(*) >= 2
