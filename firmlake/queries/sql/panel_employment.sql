SELECT history, cvrNummer, enhedsNummer,
       i.aar, i.kvartal, i.maaned, i.antalInklusivEjere, i.antalAarsvaerk, i.antalAnsatte,
       i.intervalKodeAntalInklusivEjere, i.intervalKodeAntalAarsvaerk, i.intervalKodeAntalAnsatte, i.sidstOpdateret
FROM (SELECT 'aarsbeskaeftigelse' AS history, cvrNummer, enhedsNummer,
             unnest(v.aarsbeskaeftigelse) AS i FROM hits
      UNION ALL
      SELECT 'kvartalsbeskaeftigelse' AS history, cvrNummer, enhedsNummer,
             unnest(v.kvartalsbeskaeftigelse) AS i FROM hits
      UNION ALL
      SELECT 'maanedsbeskaeftigelse' AS history, cvrNummer, enhedsNummer,
             unnest(v.maanedsbeskaeftigelse) AS i FROM hits)
