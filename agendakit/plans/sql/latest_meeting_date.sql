-- Newest valid meeting date per agency and the number of its manifest rows.
WITH m AS (
  SELECT agency, CASE WHEN regexp_full_match(meeting_date, '\d{2}-\d{2}-\d{4}')
                      THEN try_strptime(meeting_date, '%m-%d-%Y')::DATE END AS d
  FROM manifest)
SELECT agency, max(d) AS latest_date, count(*)::BIGINT AS known_rows
FROM m GROUP BY agency HAVING max(d) IS NOT NULL
