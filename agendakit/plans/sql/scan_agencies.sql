-- The agency registry as stored; a null alias list becomes an empty list.
SELECT agency_id, agency_type, agenda_type, boarddocs_code,
       coalesce(aliases, []::VARCHAR[]) AS aliases, url_base
FROM agencies
