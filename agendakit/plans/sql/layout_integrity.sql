-- Glyph and shape rows no page can hold: no page size, or outside the page.
SELECT 'glyphs' AS source, g.agency, g.agenda_id, g.page_no, g.glyph_no AS item_no,
       CASE WHEN p.height IS NULL THEN 'no_page' ELSE 'off_page' END AS reason
FROM glyphs g LEFT JOIN page_sizes p USING (agency, agenda_id, page_no)
WHERE p.height IS NULL OR g.top < 0 OR g.bottom > p.height OR g.bottom < g.top OR g.x0 < 0 OR g.x0 > p.width
UNION ALL
SELECT 'shapes', s.agency, s.agenda_id, s.page_no, s.shape_no,
       CASE WHEN p.height IS NULL THEN 'no_page' ELSE 'off_page' END
FROM shapes s LEFT JOIN page_sizes p USING (agency, agenda_id, page_no)
WHERE p.height IS NULL OR s.top < 0 OR s.bottom > p.height OR s.bottom < s.top
