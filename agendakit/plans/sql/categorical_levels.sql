-- Distinct font names, sizes and insets of annotated agendas' lines per agency, sorted as text.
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
  FROM walk WHERE is_anchor),
members AS (
  SELECT a.agency, a.agenda_id, a.page_no, a.anchor_no, a.first_glyph_no,
         g.glyph_no, g.text, g.x0, g.top
  FROM anchors a JOIN cropped g ON g.agency = a.agency AND g.agenda_id = a.agenda_id AND g.page_no = a.page_no
   AND g.top >= a.top - 2 AND g.top <= a.top + 2),
lines AS (
  SELECT agency, agenda_id, page_no, anchor_no, any_value(first_glyph_no) AS first_glyph_no,
         string_agg(text, '' ORDER BY top, x0, glyph_no) AS text,
         arg_min(text, (top, x0, glyph_no)) AS first_member,
         arg_min(x0, (top, x0, glyph_no)) FILTER (WHERE text <> ' ') AS first_non_space_x0
  FROM members GROUP BY agency, agenda_id, page_no, anchor_no
  HAVING NOT regexp_matches(string_agg(text, '' ORDER BY top, x0, glyph_no),
    '^[\s\pZ]*Page [0-9]+( of the agenda)?[\s\pZ]*$|– BOARD AGENDA[\s\pZ]*$')),
starts AS (
  SELECT agency, agenda_id, page_no, glyph_no, any_value(text) AS text, any_value(fontname) AS fontname,
         any_value(size) AS size, any_value(x0) AS x0
  FROM glyphs GROUP BY agency, agenda_id, page_no, glyph_no),
ll AS (
SELECT l.agency, l.agenda_id, l.page_no,
       (row_number() OVER (PARTITION BY l.agency, l.agenda_id ORDER BY l.page_no, l.anchor_no) - 1)::INT AS line_no,
       l.agency || '_' || regexp_extract(l.agenda_id, '(\d{2}-\d{2}-\d{4})$', 1) || '_' || l.anchor_no AS line_id,
       l.text, s.text AS first_char, s.fontname AS font_name, s.size AS font_size,
       round(CASE WHEN l.first_member = ' ' AND l.first_non_space_x0 IS NOT NULL THEN l.first_non_space_x0
                  ELSE s.x0 END, 0)::DOUBLE AS left_inset
FROM lines l JOIN starts s ON s.agency = l.agency AND s.agenda_id = l.agenda_id AND s.page_no = l.page_no
                          AND s.glyph_no = l.first_glyph_no),
lab AS (
  SELECT agency, agenda_id, line_no,
         CASE score WHEN 1 THEN 'meeting_heading' WHEN 2 THEN 'section_heading' WHEN 3 THEN 'item_heading'
                    WHEN 4 THEN 'item_text' WHEN 5 THEN 'other_text' END AS label_class
  FROM (SELECT *, row_number() OVER (PARTITION BY agency, agenda_id, line_no
                                     ORDER BY labeled_at DESC, event_no DESC) AS rn FROM label_events)
  WHERE rn = 1),
docs AS (SELECT DISTINCT agency, agenda_id FROM label_events),
v AS (
  SELECT DISTINCT agency, feature, value FROM (
    SELECT agency, 'font_name' AS feature, font_name AS value FROM ll JOIN docs USING (agency, agenda_id)
    UNION ALL SELECT agency, 'font_size', CAST(font_size AS VARCHAR) FROM ll JOIN docs USING (agency, agenda_id)
    UNION ALL SELECT agency, 'left_inset', CAST(left_inset AS VARCHAR) FROM ll JOIN docs USING (agency, agenda_id))
  WHERE value IS NOT NULL)
SELECT agency, feature, value,
       (row_number() OVER (PARTITION BY agency, feature ORDER BY value COLLATE C) - 1)::INT AS level_no
FROM v
