SELECT history, cvrNummer, enhedsNummer,
       i.branchekode, i.branchetekst, i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT 'hovedbranche' AS history, cvrNummer, enhedsNummer, unnest(v.hovedbranche) AS i FROM hits
      UNION ALL
      SELECT 'bibranche1' AS history, cvrNummer, enhedsNummer, unnest(v.bibranche1) AS i FROM hits
      UNION ALL
      SELECT 'bibranche2' AS history, cvrNummer, enhedsNummer, unnest(v.bibranche2) AS i FROM hits
      UNION ALL
      SELECT 'bibranche3' AS history, cvrNummer, enhedsNummer, unnest(v.bibranche3) AS i FROM hits)
