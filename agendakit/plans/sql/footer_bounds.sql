-- How far each page's footer reaches: y1 of the lowest rule when its y0 is under 200, else 0.
WITH r AS (
  SELECT agency, agenda_id, page_no, y0, y1,
         row_number() OVER (PARTITION BY agency, agenda_id, page_no ORDER BY y0, shape_no) AS rn
  FROM shapes WHERE kind = 'line')
SELECT p.agency, p.agenda_id, p.page_no,
       CAST(CASE WHEN r.y0 < 200 THEN r.y1 ELSE 0 END AS DECIMAL(9, 3)) AS footer
FROM page_sizes p LEFT JOIN r ON r.agency = p.agency AND r.agenda_id = p.agenda_id
                             AND r.page_no = p.page_no AND r.rn = 1
