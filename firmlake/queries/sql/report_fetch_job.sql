SELECT DISTINCT AARSRAPPORT_xml AS url,
       CASE WHEN r.url IS NULL THEN 'missing' WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty' ELSE 'fetched' END AS outcome,
       http_status, if(outcome = 'fetched', octet_length(content), NULL) AS byte_count,
       if(outcome = 'fetched', sha256(content), NULL) AS sha256
FROM flat_filings LEFT JOIN report_files r ON r.url = AARSRAPPORT_xml
WHERE ends IS NOT NULL AND AARSRAPPORT_xml IS NOT NULL
