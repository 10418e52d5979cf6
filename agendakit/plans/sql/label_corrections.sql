-- Per agency: lines labelled, answered twice or more, changed, and with an invalid final answer.
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY agency, agenda_id, line_no ORDER BY labeled_at, event_no) AS first_rn,
            row_number() OVER (PARTITION BY agency, agenda_id, line_no
                               ORDER BY labeled_at DESC, event_no DESC) AS last_rn,
            count(*) OVER (PARTITION BY agency, agenda_id, line_no) AS n
  FROM label_events),
l AS (
  SELECT agency, agenda_id, line_no, max(n) AS n,
         max(CASE WHEN first_rn = 1 THEN score END) AS first_score,
         max(CASE WHEN last_rn = 1 THEN score END) AS last_score
  FROM e GROUP BY agency, agenda_id, line_no)
SELECT agency, count(*)::BIGINT AS lines, count(*) FILTER (WHERE n >= 2)::BIGINT AS relabelled,
       count(*) FILTER (WHERE first_score IS DISTINCT FROM last_score)::BIGINT AS changed,
       count(*) FILTER (WHERE last_score IS NULL OR last_score < 1 OR last_score > 5)::BIGINT AS invalid_final
FROM l GROUP BY agency
