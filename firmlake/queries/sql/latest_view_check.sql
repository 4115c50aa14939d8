WITH fields AS (
    SELECT cvrNummer, unnest(['name', 'status', 'legal_form', 'industry', 'address']) AS field,
           unnest(['navne', 'virksomhedsstatus', 'virksomhedsform', 'hovedbranche', 'beliggenhedsadresse']) AS history,
           unnest([m.nyesteNavn.navn, m.sammensatStatus, m.nyesteVirksomhedsform.kortBeskrivelse,
                   m.nyesteHovedbranche.branchekode, m.nyesteBeliggenhedsadresse.adresseId]) AS view_value
    FROM (SELECT cvrNummer, v.virksomhedMetadata AS m FROM companies)
)
SELECT cvrNummer, field, view_value, last(value ORDER BY starts, pos) AS history_value
FROM fields LEFT JOIN spells USING (cvrNummer, history)
GROUP BY ALL
HAVING view_value IS DISTINCT FROM history_value
