-- Weight n / (k x n_c) of each labelled line within its agency.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY agency, agenda_id, line_no
                               ORDER BY labeled_at DESC, event_no DESC) AS rn
  FROM label_events),
l AS (
  SELECT agency, agenda_id, line_no,
         CASE score WHEN 1 THEN 'meeting_heading' WHEN 2 THEN 'section_heading' WHEN 3 THEN 'item_heading'
                    WHEN 4 THEN 'item_text' WHEN 5 THEN 'other_text' END AS label_class
  FROM f WHERE rn = 1),
c AS (SELECT agency, label_class, count(*) AS n_c FROM l WHERE label_class IS NOT NULL GROUP BY ALL),
a AS (SELECT agency, sum(n_c) AS n, count(*) AS k FROM c GROUP BY agency)
SELECT l.agency, agenda_id, line_no, l.label_class, (a.n / (a.k * c.n_c))::DOUBLE AS weight
FROM l JOIN c USING (agency, label_class) JOIN a USING (agency)
