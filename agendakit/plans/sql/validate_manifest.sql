-- One row per manifest row and failed rule.
WITH d AS (SELECT agency, agenda_id FROM manifest GROUP BY ALL HAVING count(*) > 1)
SELECT manifest_no, agency, agenda_id, 'bad_date' AS rule FROM manifest
WHERE meeting_date IS NULL OR NOT regexp_full_match(meeting_date, '\d{2}-\d{2}-\d{4}')
   OR try_strptime(meeting_date, '%m-%d-%Y') IS NULL
UNION ALL
SELECT manifest_no, agency, agenda_id, 'unknown_agency' FROM manifest
WHERE agency NOT IN (SELECT agency_id FROM agencies)
UNION ALL
SELECT manifest_no, agency, agenda_id, 'no_url' FROM manifest WHERE boarddocs_id IS NULL AND url IS NULL
UNION ALL
SELECT manifest_no, agency, agenda_id, 'duplicate_id' FROM manifest JOIN d USING (agency, agenda_id)
