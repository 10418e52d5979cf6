-- Two school-year agenda URLs per day from each probing agency's newest meeting to 2017-12-31.
WITH m AS (
  SELECT agency, max(CASE WHEN regexp_full_match(meeting_date, '\d{2}-\d{2}-\d{4}')
                          THEN try_strptime(meeting_date, '%m-%d-%Y')::DATE END) AS latest
  FROM manifest GROUP BY agency),
a AS (
  SELECT agency_id AS agency, url_base FROM agencies
  WHERE agenda_type = 'pdf' AND url_base IS NOT NULL),
days AS (
  SELECT a.agency, a.url_base, unnest(generate_series(coalesce(m.latest, DATE '2016-01-01'),
                                                      DATE '2017-12-31', INTERVAL 1 DAY))::DATE AS day
  FROM a LEFT JOIN m USING (agency)
  WHERE coalesce(m.latest, DATE '2016-01-01') <= DATE '2017-12-31')
SELECT agency, day, p.preference,
       url_base || CASE WHEN p.preference = 1
                        THEN CAST(year(day) % 100 - 1 AS VARCHAR) || CAST(year(day) % 100 AS VARCHAR)
                        ELSE CAST(year(day) % 100 AS VARCHAR) || CAST(year(day) % 100 + 1 AS VARCHAR) END
               || '/Board%20Agenda%20-%20Public%20' || strftime(day, '%m%d%y') || '.pdf' AS url
FROM days, (SELECT 1 AS preference UNION ALL SELECT 2) p
