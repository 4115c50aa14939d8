SELECT cvrNummer, m.nyesteNavn.navn AS name, m.nyesteVirksomhedsform.kortBeskrivelse AS legal_form,
       m.nyesteHovedbranche.branchekode AS industry_code,
       m.nyesteBeliggenhedsadresse.kommune.kommuneKode AS municipality_code,
       m.nyesteAarsbeskaeftigelse.antalAnsatte AS employees,
       TRY_CAST(regexp_extract(m.stiftelsesDato, day_form) AS DATE) AS founded,
       v.reklamebeskyttet AS advertising_protected, phone, email
FROM (SELECT *, v.virksomhedMetadata AS m FROM companies, forms)
LEFT JOIN (SELECT cvrNummer,
                  last(value ORDER BY starts, pos) FILTER (history = 'telefonNummer') AS phone,
                  last(value ORDER BY starts, pos) FILTER (history = 'elektroniskPost') AS email
           FROM spells WHERE ends IS NULL GROUP BY ALL) USING (cvrNummer)
WHERE m.sammensatStatus = 'NORMAL'
