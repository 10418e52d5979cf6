-- The output key of each report file: its date-like key, else the file name less '.docx' and 'AgendaReport_'.
SELECT report_file,
       CASE WHEN regexp_extract(report_file, '\d{4}\w{3}\d+') <> '' THEN regexp_extract(report_file, '\d{4}\w{3}\d+')
            ELSE replace(replace(report_file, '.docx', ''), 'AgendaReport_', '') END AS report_key
FROM report_docs
