-- Flow and discovery method of each agency; agenda types must match exactly.
SELECT agency_id, flow,
       CASE WHEN flow = 'layout' THEN CASE WHEN url_base IS NOT NULL THEN 'date_probe' ELSE 'table_listing' END
            WHEN flow = 'portal' THEN 'portal_listing' END AS discovery
FROM (SELECT agency_id, url_base,
             CASE WHEN agenda_type = 'pdf' THEN 'layout' WHEN agenda_type = 'boarddocs' THEN 'portal'
                  ELSE 'unsupported' END AS flow
      FROM agencies)
