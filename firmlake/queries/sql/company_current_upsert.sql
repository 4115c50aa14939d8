WITH rivals AS (
    SELECT cvrNummer, false AS is_update, hit_no AS source_no, updated_at, m.nyesteNavn.navn AS name,
           m.sammensatStatus AS status, m.nyesteBeliggenhedsadresse.kommune.kommuneKode AS municipality_code
    FROM (SELECT *, v.virksomhedMetadata AS m FROM hits)
    UNION ALL
    SELECT cvrNummer, true, update_no, updated_at, name, status,
           TRY_CAST((v -> '$.virksomhedMetadata.nyesteBeliggenhedsadresse.kommune.kommuneKode')::VARCHAR AS INT)
    FROM updates
)
SELECT cvrNummer,
       CASE WHEN NOT is_update THEN 'kept' WHEN bool_and(is_update) OVER (PARTITION BY cvrNummer) THEN 'inserted'
            ELSE 'updated' END AS action,
       source_no, updated_at, name, status, municipality_code
FROM rivals WHERE cvrNummer IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cvrNummer ORDER BY updated_at DESC NULLS LAST, is_update DESC, source_no DESC)
