WITH cells AS (
    SELECT hit_no, count(url) AS links, map(list(document_key), list(url)) AS urls
    FROM (SELECT hit_no, document_key, last(url ORDER BY pos) AS url FROM filing_documents
          WHERE document_key IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT hit_no, doc ->> '_index' AS _index, doc ->> '_type' AS _type, _id,
       TRY_CAST((doc -> '_score')::VARCHAR AS DOUBLE) AS _score, cvrNummer,
       doc ->> '$._source.sagsNummer' AS sagsNummer,
       published_text AS offentliggoerelsesTidspunkt, amended AS omgoerelse,
       startDato AS regnskab_regnskabsperiode_startDato, slutDato AS regnskab_regnskabsperiode_slutDato,
       AARSRAPPORT_xml, AARSRAPPORT_pdf, AARSRAPPORT_html, AARSRAPPORT_tiff,
       urls['HALVAARSRAPPORT_pdf'] AS HALVAARSRAPPORT_pdf, urls['UNKNOWN_pdf'] AS UNKNOWN_pdf,
       urls['UNKNOWN_xml'] AS UNKNOWN_xml, coalesce(links, 0)::INT AS link_count
FROM flat_filings LEFT JOIN cells USING (hit_no)
