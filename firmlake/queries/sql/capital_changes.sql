WITH amounts AS (
    SELECT cvrNummer, starts, arg_max(amount, pos) AS capital
    FROM (SELECT *, TRY_CAST(regexp_extract(value, number_form, 1) AS DOUBLE) AS amount FROM spells, forms)
    WHERE history = 'capital' AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT cvrNummer, starts AS changed_on, capital,
       lag(capital) OVER (PARTITION BY cvrNummer ORDER BY starts) AS previous_capital,
       CASE sign(capital - previous_capital) WHEN 1 THEN 'increase' WHEN -1 THEN 'reduction'
            ELSE 'initial' END AS direction
FROM amounts
QUALIFY capital IS DISTINCT FROM previous_capital
