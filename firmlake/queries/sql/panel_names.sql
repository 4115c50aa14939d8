SELECT history, cvrNummer, enhedsNummer,
       i.navn, i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT 'navne' AS history, cvrNummer, enhedsNummer, unnest(v.navne) AS i FROM hits
      UNION ALL
      SELECT 'binavne' AS history, cvrNummer, enhedsNummer, unnest(v.binavne) AS i FROM hits)
