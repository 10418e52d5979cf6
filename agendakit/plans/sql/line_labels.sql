-- The final answer per annotated line: latest labeled_at, then greatest event_no.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY agency, agenda_id, line_no
                               ORDER BY labeled_at DESC, event_no DESC) AS rn
  FROM label_events)
SELECT agency, agenda_id, line_no, score,
       CASE score WHEN 1 THEN 'meeting_heading' WHEN 2 THEN 'section_heading' WHEN 3 THEN 'item_heading'
                  WHEN 4 THEN 'item_text' WHEN 5 THEN 'other_text' END AS label_class,
       coalesce((score = 1)::INT, 0) AS meeting_heading, coalesce((score = 2)::INT, 0) AS section_heading,
       coalesce((score = 3)::INT, 0) AS item_heading, coalesce((score = 4)::INT, 0) AS item_text,
       coalesce((score = 5)::INT, 0) AS other_text
FROM f WHERE rn = 1
