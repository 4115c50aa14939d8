WITH
forms AS (
    SELECT '^(?:[1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d' AS day_form,
           day_form || 'T(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)$' AS instant_form,
           '^[ \t\r\n]*([+-]?\d+(?:\.\d+)?)[ \t\r\n]*$' AS number_form
),
hits AS (
    SELECT hit_no, v, v.cvrNummer, v.enhedsNummer,
           timezone('UTC', TRY_CAST(regexp_extract(v.sidstOpdateret, instant_form) AS TIMESTAMPTZ)) AS updated_at
    FROM (SELECT hit_no, _source.Vrvirksomhed AS v FROM company_hits), forms
),
companies AS (
    SELECT * FROM hits
    WHERE hit_no IN (SELECT first(hit_no ORDER BY updated_at DESC NULLS LAST, hit_no DESC)
                     FROM hits WHERE cvrNummer IS NOT NULL GROUP BY cvrNummer)
),
listed_items AS (
    SELECT cvrNummer, 'navne' AS history, pos, i.periode, i.navn AS value
    FROM companies, unnest(v.navne) WITH ORDINALITY t(i, pos)
    UNION ALL BY NAME
    SELECT cvrNummer, 'virksomhedsstatus' AS history, pos, i.periode, i.status AS value
    FROM companies, unnest(v.virksomhedsstatus) WITH ORDINALITY t(i, pos)
    UNION ALL BY NAME
    SELECT cvrNummer, 'virksomhedsform' AS history, pos, i.periode, i.kortBeskrivelse AS value
    FROM companies, unnest(v.virksomhedsform) WITH ORDINALITY t(i, pos)
    UNION ALL BY NAME
    SELECT cvrNummer, 'hovedbranche' AS history, pos, i.periode, i.branchekode AS value
    FROM companies, unnest(v.hovedbranche) WITH ORDINALITY t(i, pos)
    UNION ALL BY NAME
    SELECT cvrNummer, 'beliggenhedsadresse' AS history, pos, i.periode, i.adresseId AS value,
           i.kommune.kommuneKode AS municipality, i.vejnavn AS street, i.postnummer AS postal_code
    FROM companies, unnest(v.beliggenhedsadresse) WITH ORDINALITY t(i, pos)
    UNION ALL BY NAME
    SELECT cvrNummer, 'livsforloeb' AS history, pos, i.periode
    FROM companies, unnest(v.livsforloeb) WITH ORDINALITY t(i, pos)
    UNION ALL BY NAME
    SELECT cvrNummer, 'telefonNummer' AS history, pos, i.periode, if(i.hemmelig, NULL, i.kontaktoplysning) AS value
    FROM companies, unnest(v.telefonNummer) WITH ORDINALITY t(i, pos)
    UNION ALL BY NAME
    SELECT cvrNummer, 'elektroniskPost' AS history, pos, i.periode, if(i.hemmelig, NULL, i.kontaktoplysning) AS value
    FROM companies, unnest(v.elektroniskPost) WITH ORDINALITY t(i, pos)
    UNION ALL BY NAME
    SELECT cvrNummer, 'capital' AS history, (outer_pos << 32) + inner_pos AS pos, i.periode, i.vaerdi AS value
    FROM companies, unnest(v.attributter) WITH ORDINALITY s(a, outer_pos),
         unnest(a.vaerdier) WITH ORDINALITY t(i, inner_pos)
    WHERE a.type = 'KAPITAL'
    UNION ALL BY NAME
    SELECT cvrNummer, if(o.hovedtype = 'LEDELSESORGAN' AND a.type = 'FUNKTION', 'officer', 'other_role') AS history,
           i.periode, i.vaerdi AS value, r.deltager.enhedsNummer AS participant
    FROM (SELECT *, unnest(a.vaerdier) AS i
          FROM (SELECT *, unnest(m.attributter) AS a
                FROM (SELECT *, unnest(o.medlemsData) AS m
                      FROM (SELECT *, unnest(r.organisationer) AS o
                            FROM (SELECT cvrNummer, unnest(v.deltagerRelation) AS r FROM companies)))))
    WHERE participant IS NOT NULL
),
items AS (
    SELECT listed_items.* EXCLUDE (periode),
           TRY_CAST(regexp_extract(periode.gyldigFra, day_form) AS DATE) AS starts,
           TRY_CAST(regexp_extract(periode.gyldigTil, day_form) AS DATE) AS ends
    FROM listed_items, forms
),
spells AS (
    SELECT *, coalesce(ends, DATE '20000-01-01') AS reach FROM items WHERE starts <= reach
),
milestones AS (
    SELECT cvrNummer,
           min(starts) FILTER (history = 'livsforloeb') AS born,
           nullif(max(reach) FILTER (history = 'livsforloeb'), DATE '20000-01-01') AS closed,
           min(starts) FILTER (history = 'virksomhedsstatus' AND value = 'UNDER KONKURS') AS bankrupt_on
    FROM spells GROUP BY ALL
),
employment AS (
    SELECT cvrNummer, grain, e.aar AS year, part, e.antalAnsatte AS staff, e.antalAarsvaerk AS full_time_equivalents
    FROM (SELECT cvrNummer, 'year' AS grain, 0 AS part, e, pos
          FROM companies, unnest(v.aarsbeskaeftigelse) WITH ORDINALITY t(e, pos)
          UNION ALL
          SELECT cvrNummer, 'quarter', e.kvartal, e, pos
          FROM companies, unnest(v.kvartalsbeskaeftigelse) WITH ORDINALITY t(e, pos)
          UNION ALL
          SELECT cvrNummer, 'month', e.maaned, e, pos
          FROM companies, unnest(v.maanedsbeskaeftigelse) WITH ORDINALITY t(e, pos)), forms
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cvrNummer, grain, e.aar, part
        ORDER BY TRY_CAST(regexp_extract(e.sidstOpdateret, instant_form) AS TIMESTAMPTZ) DESC NULLS LAST, pos DESC)
),
yearly_staff AS (
    SELECT cvrNummer, year, staff, full_time_equivalents FROM employment WHERE grain = 'year'
),
days_of_interest AS (
    SELECT cvrNummer, unnest([make_date(y, 1, 1), make_date(y, 6, 30), make_date(y, 12, 31)]) AS day
    FROM companies, range(2015, 2025) t(y)
    UNION SELECT cvrNummer, unnest([starts, ends, ends + 1]) FROM spells WHERE participant IS NULL
    UNION SELECT cvrNummer, make_date(year, 12, 31) FROM yearly_staff WHERE year BETWEEN 1 AND 9999
),
states AS (
    SELECT d.cvrNummer, day, year(day)::INT AS year, month(day) = 12 AND dayofmonth(day) = 31 AS is_year_end,
           count(*) FILTER (history = 'livsforloeb') > 0 AS alive,
           last(value ORDER BY starts, pos) FILTER (history = 'navne') AS name,
           last(value ORDER BY starts, pos) FILTER (history = 'virksomhedsstatus') AS status,
           last(value ORDER BY starts, pos) FILTER (history = 'virksomhedsform') AS legal_form,
           last(value ORDER BY starts, pos) FILTER (history = 'hovedbranche') AS industry_code,
           last(municipality ORDER BY starts, pos) FILTER (history = 'beliggenhedsadresse') AS municipality_code,
           last(street ORDER BY starts, pos) FILTER (history = 'beliggenhedsadresse') AS street,
           last(postal_code ORDER BY starts, pos) FILTER (history = 'beliggenhedsadresse') AS postal_code,
           count(DISTINCT participant) FILTER (history = 'officer')::INT AS officer_count,
           coalesce(left(industry_code, 2), 'unknown') AS division
    FROM days_of_interest d LEFT JOIN spells s ON s.cvrNummer = d.cvrNummer AND day BETWEEN starts AND reach
    WHERE day IS NOT NULL
    GROUP BY d.cvrNummer, day
),
updates AS (
    SELECT *, doc -> '$._source.Vrvirksomhed' AS v,
           TRY_CAST((v -> 'cvrNummer')::VARCHAR AS BIGINT) AS cvrNummer,
           timezone('UTC', TRY_CAST(regexp_extract(v ->> 'sidstOpdateret', instant_form) AS TIMESTAMPTZ)) AS updated_at,
           v ->> '$.virksomhedMetadata.nyesteNavn.navn' AS name,
           v ->> '$.virksomhedMetadata.sammensatStatus' AS status
    FROM (SELECT DISTINCT update_no, received_at,
                 CASE WHEN json_valid(hit) THEN if(json_type(hit) = 'OBJECT', hit, NULL) END::JSON AS doc
          FROM company_updates), forms
),
filing_rows AS (
    SELECT hit_no, fetched_at, doc, doc ->> '_id' AS _id,
           TRY_CAST((doc -> '$._source.cvrNummer')::VARCHAR AS BIGINT) AS cvrNummer,
           doc ->> '$._source.regnskab.regnskabsperiode.startDato' AS startDato,
           doc ->> '$._source.regnskab.regnskabsperiode.slutDato' AS slutDato,
           TRY_CAST(regexp_extract(startDato, day_form) AS DATE) AS starts,
           TRY_CAST(regexp_extract(slutDato, day_form) AS DATE) AS ends,
           doc ->> '$._source.offentliggoerelsesTidspunkt' AS published_text,
           timezone('UTC', TRY_CAST(regexp_extract(published_text, instant_form) AS TIMESTAMPTZ)) AS published_at,
           CASE (doc -> '$._source.omgoerelse')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS amended
    FROM (SELECT *, CASE WHEN json_valid(hit) THEN if(json_type(hit) = 'OBJECT', hit, NULL) END::JSON AS doc
          FROM filing_hits), forms
    WHERE doc IS NOT NULL
),
filing_documents AS (
    SELECT hit_no, (pos - 1)::INT AS pos,
           if(json_exists(d, '$.dokumentType'), nullif(d ->> 'dokumentType', ''), 'UNKNOWN') AS document_type,
           CASE d ->> 'dokumentMimeType' WHEN 'application/xml' THEN 'xml' WHEN 'application/pdf' THEN 'pdf'
                WHEN 'application/xhtml+xml' THEN 'html' WHEN 'image/tiff' THEN 'tiff' END AS format,
           document_type || '_' || format AS document_key,
           if(json_exists(d, '$.dokumentUrl'), d ->> 'dokumentUrl', '') AS url
    FROM filing_rows, unnest(doc -> '$._source.dokumenter[*]') WITH ORDINALITY t(d, pos)
),
flat_filings AS (
    SELECT * FROM filing_rows LEFT JOIN (
        SELECT hit_no, count(DISTINCT document_key) AS keys_listed,
               last(url ORDER BY pos) FILTER (document_key = 'AARSRAPPORT_xml') AS AARSRAPPORT_xml,
               last(url ORDER BY pos) FILTER (document_key = 'AARSRAPPORT_pdf') AS AARSRAPPORT_pdf,
               last(url ORDER BY pos) FILTER (document_key = 'AARSRAPPORT_html') AS AARSRAPPORT_html,
               last(url ORDER BY pos) FILTER (document_key = 'AARSRAPPORT_tiff') AS AARSRAPPORT_tiff
        FROM filing_documents GROUP BY hit_no) USING (hit_no)
),
yearly_filings AS (
    SELECT unnest(list_distinct([year(starts), year(ends)]))::INT AS year, * FROM flat_filings
)
