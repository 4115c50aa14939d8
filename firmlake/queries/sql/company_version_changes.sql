WITH standing AS (
    SELECT cvrNummer, updated_at, v.virksomhedMetadata AS m FROM hits
    WHERE hit_no IN (SELECT max(hit_no) FROM hits WHERE cvrNummer IS NOT NULL AND updated_at IS NOT NULL
                     GROUP BY cvrNummer, updated_at)
), fields AS (
    SELECT cvrNummer, updated_at, unnest(['name', 'status', 'legal_form', 'industry', 'address']) AS field,
           unnest([m.nyesteNavn.navn, m.sammensatStatus, m.nyesteVirksomhedsform.kortBeskrivelse,
                   m.nyesteHovedbranche.branchekode, m.nyesteBeliggenhedsadresse.adresseId]) AS value
    FROM standing
)
SELECT cvrNummer, updated_at AS changed_at, field, lag(value) OVER in_time AS old_value, value AS new_value
FROM fields
WINDOW in_time AS (PARTITION BY cvrNummer, field ORDER BY updated_at)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
