-- One row per URL: fetches, distinct fetches, latest status, any success and last fetch time.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status DESC) AS rn FROM responses),
d AS (SELECT url, count(*) AS distinct_fetches FROM (SELECT DISTINCT url, fetched_at, status, content FROM responses)
      GROUP BY url)
SELECT r.url, count(*)::BIGINT AS fetches, any_value(d.distinct_fetches)::BIGINT AS distinct_fetches,
       max(CASE WHEN rn = 1 THEN status END) AS last_status, bool_or(status = 200) AS ever_ok,
       max(fetched_at) AS last_fetched
FROM r JOIN d USING (url) GROUP BY r.url
