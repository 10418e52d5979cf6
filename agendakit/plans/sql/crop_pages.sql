-- Glyphs overlapping the band between each page's header and footer.
WITH c AS (
  SELECT s.agency, s.agenda_id, s.page_no, min(s.bottom) AS m
  FROM shapes s JOIN page_sizes p USING (agency, agenda_id, page_no)
  WHERE s.kind = 'line' OR (s.kind = 'rect' AND s.width > p.width / 2 AND s.height > p.height / 10)
  GROUP BY ALL),
r AS (
  SELECT agency, agenda_id, page_no, y0, y1,
         row_number() OVER (PARTITION BY agency, agenda_id, page_no ORDER BY y0, shape_no) AS rn
  FROM shapes WHERE kind = 'line'),
b AS (
  SELECT p.agency, p.agenda_id, p.page_no,
         CASE WHEN c.m IS NOT NULL AND c.m < CASE WHEN p.page_no = 0 THEN p.height / 2 ELSE 100 END
              THEN c.m ELSE 30 END AS band_start,
         p.height - CASE WHEN r.y0 < 200 THEN r.y1 ELSE 0 END AS band_end
  FROM page_sizes p LEFT JOIN c USING (agency, agenda_id, page_no)
  LEFT JOIN r ON r.agency = p.agency AND r.agenda_id = p.agenda_id AND r.page_no = p.page_no AND r.rn = 1)
SELECT g.agency, g.agenda_id, g.page_no, g.glyph_no
FROM glyphs g JOIN b USING (agency, agenda_id, page_no)
WHERE g.bottom > b.band_start AND g.top < b.band_end
