-- Undownloaded PDF entries with their latest response, marked downloaded whatever the status.
WITH r AS (
  SELECT url, status, octet_length(content)::INT AS n_bytes,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status DESC,
                                                  octet_length(content) DESC NULLS LAST) AS rn
  FROM responses)
SELECT m.manifest_no, m.agency, m.agenda_id, m.url, r.status, r.n_bytes, true AS downloaded
FROM manifest m JOIN r ON r.url = m.url AND r.rn = 1
WHERE m.boarddocs_id IS NULL AND NOT coalesce(m.downloaded, false) AND m.url IS NOT NULL
