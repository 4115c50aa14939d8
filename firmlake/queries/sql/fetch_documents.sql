SELECT DISTINCT url, http_status, octet_length(content) AS byte_count FROM report_files
WHERE url IN (SELECT AARSRAPPORT_xml FROM flat_filings WHERE ends IS NOT NULL)
