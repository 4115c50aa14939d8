WITH names AS (
    SELECT cvrNummer,
           regexp_replace(lower(nfc_normalize(v.virksomhedMetadata.nyesteNavn.navn)), '[^\p{L}\p{Nd}]', '', 'g') AS text
    FROM companies
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY cvrNummer) AS size
    FROM (SELECT DISTINCT cvrNummer, substr(text, unnest(range(1, length(text) - 1)), 3) AS trigram FROM names)
)
SELECT a.cvrNummer AS company_a, b.cvrNummer AS company_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.cvrNummer < b.cvrNummer
GROUP BY a.cvrNummer, b.cvrNummer, a.size, b.size
HAVING similarity >= 0.8
