-- Where each page's header ends: the least bottom of its rules and large boxes under the limit, else 30.
WITH c AS (
  SELECT s.agency, s.agenda_id, s.page_no, min(s.bottom) AS m
  FROM shapes s JOIN page_sizes p USING (agency, agenda_id, page_no)
  WHERE s.kind = 'line' OR (s.kind = 'rect' AND s.width > p.width / 2 AND s.height > p.height / 10)
  GROUP BY ALL)
SELECT p.agency, p.agenda_id, p.page_no,
       CAST(CASE WHEN c.m IS NOT NULL AND c.m < CASE WHEN p.page_no = 0 THEN p.height / 2 ELSE 100 END
                 THEN c.m ELSE 30 END AS DECIMAL(9, 3)) AS header
FROM page_sizes p LEFT JOIN c USING (agency, agenda_id, page_no)
