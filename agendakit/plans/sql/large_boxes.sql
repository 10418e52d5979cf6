-- Rectangles wider than half their page and taller than a tenth of it.
SELECT s.agency, s.agenda_id, s.page_no, s.shape_no, s.top, s.bottom
FROM shapes s JOIN page_sizes p USING (agency, agenda_id, page_no)
WHERE s.kind = 'rect' AND s.width > p.width / 2 AND s.height > p.height / 10
