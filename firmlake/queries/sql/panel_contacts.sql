SELECT history, cvrNummer, enhedsNummer,
       i.kontaktoplysning, i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT 'telefonNummer' AS history, cvrNummer, enhedsNummer, unnest(v.telefonNummer) AS i FROM hits
      UNION ALL
      SELECT 'telefaxNummer' AS history, cvrNummer, enhedsNummer, unnest(v.telefaxNummer) AS i FROM hits
      UNION ALL
      SELECT 'elektroniskPost' AS history, cvrNummer, enhedsNummer, unnest(v.elektroniskPost) AS i FROM hits
      UNION ALL
      SELECT 'hjemmeside' AS history, cvrNummer, enhedsNummer, unnest(v.hjemmeside) AS i FROM hits)
