SELECT cvrNummer AS cvr_number, enhedsNummer AS unit_number,
       CASE i.branchekode WHEN '949900' THEN 'other_organizations_and_associations_nec' WHEN '980000' THEN 'unspecified'
            WHEN '620100' THEN 'computer_programming' WHEN '702200' THEN 'business_consultancy'
            ELSE i.branchekode END AS industry_code,
       i.branchetekst AS industry_text,
       i.periode.gyldigFra AS valid_from, i.periode.gyldigTil AS valid_to, i.sidstOpdateret AS last_updated
FROM (SELECT cvrNummer, enhedsNummer, unnest(v.hovedbranche) AS i FROM hits)
