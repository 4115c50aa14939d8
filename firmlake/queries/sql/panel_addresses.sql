SELECT history, cvrNummer, enhedsNummer,
       i.landekode, i.fritekst, i.vejkode, i.vejnavn, i.husnummerFra, i.husnummerTil, i.bogstavFra, i.bogstavTil,
       i.etage, i.sidedoer, i.conavn, i.postboks, i.postnummer, i.postdistrikt, i.bynavn, i.adresseId,
       i.sidstValideret, i.kommune.kommuneKode, i.kommune.kommuneNavn,
       i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT 'beliggenhedsadresse' AS history, cvrNummer, enhedsNummer, unnest(v.beliggenhedsadresse) AS i FROM hits
      UNION ALL
      SELECT 'postadresse' AS history, cvrNummer, enhedsNummer, unnest(v.postadresse) AS i FROM hits)
