-- Downloaded, unscanned, unparsed PDF meetings and unparsed portal meetings.
WITH m AS (
  SELECT agency, agenda_id, coalesce(downloaded, false) AS dl, coalesce(scanned, false) AS sc,
         coalesce(parsed, false) AS pa,
         CASE WHEN boarddocs_id IS NOT NULL THEN 'portal' ELSE 'layout' END AS flow
  FROM manifest)
SELECT agency, agenda_id, min(flow) AS flow FROM m
WHERE (flow = 'layout' AND dl AND NOT sc AND NOT pa) OR (flow = 'portal' AND NOT pa)
GROUP BY agency, agenda_id
