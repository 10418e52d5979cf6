-- Line starts of each cropped page: a fold over the page's distinct tops in order, where a
-- top at least 2 points from the previous start begins a new line.
WITH RECURSIVE c AS (
  SELECT s.agency, s.agenda_id, s.page_no, min(s.bottom) AS m
  FROM shapes s JOIN page_sizes p USING (agency, agenda_id, page_no)
  WHERE s.kind = 'line' OR (s.kind = 'rect' AND s.width > p.width / 2 AND s.height > p.height / 10)
  GROUP BY ALL),
r AS (
  SELECT agency, agenda_id, page_no, y0, y1,
         row_number() OVER (PARTITION BY agency, agenda_id, page_no ORDER BY y0, shape_no) AS rn
  FROM shapes WHERE kind = 'line'),
b AS (
  SELECT p.agency, p.agenda_id, p.page_no, p.width,
         CASE WHEN c.m IS NOT NULL AND c.m < CASE WHEN p.page_no = 0 THEN p.height / 2 ELSE 100 END
              THEN c.m ELSE 30 END AS band_start,
         p.height - CASE WHEN r.y0 < 200 THEN r.y1 ELSE 0 END AS band_end
  FROM page_sizes p LEFT JOIN c USING (agency, agenda_id, page_no)
  LEFT JOIN r ON r.agency = p.agency AND r.agenda_id = p.agenda_id AND r.page_no = p.page_no AND r.rn = 1),
cropped AS (
  SELECT g.* FROM glyphs g JOIN b USING (agency, agenda_id, page_no)
  WHERE g.bottom > b.band_start AND g.top < b.band_end),
boxes AS (
  SELECT s.agency, s.agenda_id, s.page_no, greatest(s.top, b.band_start) AS btop, least(s.bottom, b.band_end) AS bbottom
  FROM shapes s JOIN b USING (agency, agenda_id, page_no)
  WHERE s.kind = 'rect' AND s.bottom > b.band_start AND s.top < b.band_end AND s.width > b.width / 2
    AND least(s.bottom, b.band_end) - greatest(s.top, b.band_start) > (b.band_end - b.band_start) / 10),
free AS (
  SELECT * FROM cropped g WHERE NOT EXISTS (
    SELECT 1 FROM boxes x WHERE x.agency = g.agency AND x.agenda_id = g.agenda_id AND x.page_no = g.page_no
      AND g.top >= x.btop AND g.bottom <= x.bbottom)),
tops AS (
  SELECT agency, agenda_id, page_no, top, arg_min(glyph_no, (x0, glyph_no)) AS first_glyph_no,
         row_number() OVER (PARTITION BY agency, agenda_id, page_no ORDER BY top) AS rn
  FROM free GROUP BY agency, agenda_id, page_no, top),
walk AS (
  SELECT agency, agenda_id, page_no, rn, top, first_glyph_no,
         CASE WHEN abs(top) >= 2 THEN top ELSE 0 END AS prev, abs(top) >= 2 AS is_anchor
  FROM tops WHERE rn = 1
  UNION ALL
  SELECT t.agency, t.agenda_id, t.page_no, t.rn, t.top, t.first_glyph_no,
         CASE WHEN abs(t.top - w.prev) >= 2 THEN t.top ELSE w.prev END, abs(t.top - w.prev) >= 2
  FROM walk w JOIN tops t ON t.agency = w.agency AND t.agenda_id = w.agenda_id AND t.page_no = w.page_no
                          AND t.rn = w.rn + 1),
anchors AS (
  SELECT agency, agenda_id, page_no, top, first_glyph_no,
         (row_number() OVER (PARTITION BY agency, agenda_id, page_no ORDER BY top) - 1)::INT AS anchor_no
  FROM walk WHERE is_anchor)
SELECT agency, agenda_id, page_no, anchor_no, top, first_glyph_no FROM anchors
