WITH judged AS (
    SELECT cvrNummer, history, pos, if(starts IS NULL, 'no_start', 'reversed') AS issue, starts, NULL AS covered_to
    FROM items WHERE starts IS NULL OR ends < starts
    UNION ALL BY NAME
    SELECT s.cvrNummer, s.history, s.pos, s.starts, max(e.reach) AS covered_to,
           CASE WHEN s.starts <= covered_to THEN 'overlap' WHEN s.starts > covered_to + 1 THEN 'gap' END AS issue
    FROM spells s JOIN spells e
      ON e.cvrNummer = s.cvrNummer AND e.history = s.history AND (e.starts, e.pos) < (s.starts, s.pos)
    GROUP BY s.cvrNummer, s.history, s.pos, s.starts
)
SELECT cvrNummer, history, (pos - 1)::INT AS item_pos, issue, starts,
       if(issue = 'gap', starts - covered_to - 1, NULL)::INT AS gap_days
FROM judged
WHERE issue IS NOT NULL
  AND history IN ('navne', 'beliggenhedsadresse', 'hovedbranche', 'virksomhedsform', 'virksomhedsstatus')
