-- Saved meeting state with typed dates, false for missing flags and the flow of each row.
SELECT manifest_no, agency, agenda_id,
       CASE WHEN regexp_full_match(meeting_date, '\d{2}-\d{2}-\d{4}')
            THEN try_strptime(meeting_date, '%m-%d-%Y')::DATE END AS meeting_date,
       url, coalesce(downloaded, false) AS downloaded, coalesce(scanned, false) AS scanned,
       coalesce(parsed, false) AS parsed, boarddocs_id, meeting_title, meeting_title_raw,
       CASE WHEN boarddocs_id IS NOT NULL THEN 'portal' ELSE 'layout' END AS flow
FROM manifest
