WITH inspected AS (
    SELECT *, json_type(v) = 'OBJECT' AS has_company,
           json_extract(v, ['navne', 'binavne', 'beliggenhedsadresse', 'postadresse', 'hovedbranche', 'bibranche1',
                            'bibranche2', 'bibranche3', 'aarsbeskaeftigelse', 'kvartalsbeskaeftigelse',
                            'maanedsbeskaeftigelse', 'virksomhedsstatus', 'telefonNummer', 'telefaxNummer',
                            'elektroniskPost', 'hjemmeside', 'virksomhedsform', 'regNummer', 'livsforloeb',
                            'deltagerRelation', 'attributter']) AS lists
    FROM updates
)
SELECT update_no,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN has_company IS NOT TRUE THEN 'no_company'
            WHEN cvrNummer IS NULL THEN 'no_number' ELSE 'ok' END AS verdict,
       cvrNummer, updated_at, name AS latest_name,
       if(has_company, coalesce(list_sum([json_array_length(l) FOR l IN lists]), 0), NULL)::INT AS history_items,
       if(has_company, len([l FOR l IN lists IF json_type(l) NOT IN ('ARRAY', 'NULL')]), NULL)::INT AS mistyped_lists
FROM inspected
