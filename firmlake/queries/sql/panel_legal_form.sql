SELECT cvrNummer, enhedsNummer,
       i.kortBeskrivelse, i.langBeskrivelse, i.ansvarligDataleverandoer,
       i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT cvrNummer, enhedsNummer, unnest(v.virksomhedsform) AS i FROM hits)
