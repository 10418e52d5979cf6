-- First, middle and last eligible agendas of PDF agencies with fewer than three labelled agendas.
WITH done AS (SELECT DISTINCT agency, agenda_id FROM label_events),
short AS (
  SELECT agency_id AS agency FROM agencies
  WHERE agenda_type = 'pdf' AND agency_id NOT IN (SELECT agency FROM done GROUP BY agency HAVING count(*) >= 3)),
e AS (
  SELECT agency, agenda_id, row_number() OVER (PARTITION BY agency ORDER BY manifest_no) - 1 AS position,
         count(*) OVER (PARTITION BY agency) AS n
  FROM manifest
  WHERE coalesce(downloaded, false) AND NOT coalesce(scanned, false) AND agency IN (SELECT agency FROM short))
SELECT agency, agenda_id, position::INT AS position FROM e
WHERE (position = 0 OR position = n // 2 OR position = n - 1)
  AND NOT EXISTS (SELECT 1 FROM done WHERE done.agency = e.agency AND done.agenda_id = e.agenda_id)
