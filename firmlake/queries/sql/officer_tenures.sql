WITH roles AS (
    SELECT * FROM spells WHERE history = 'officer'
), openings AS (
    SELECT DISTINCT cvrNummer, participant, starts AS valid_from FROM roles r
    WHERE NOT EXISTS (FROM roles e WHERE e.cvrNummer = r.cvrNummer AND e.participant = r.participant
                                     AND r.starts - 1 BETWEEN e.starts AND e.reach)
)
SELECT r.cvrNummer, r.participant, valid_from, last(ends ORDER BY reach) AS valid_to,
       count(DISTINCT value)::INT AS title_count
FROM roles r
ASOF JOIN openings o ON o.cvrNummer = r.cvrNummer AND o.participant = r.participant AND r.starts >= valid_from
GROUP BY ALL
