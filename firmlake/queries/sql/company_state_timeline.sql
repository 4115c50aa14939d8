WITH turns AS (
    SELECT cvrNummer, day, status, legal_form, industry_code, municipality_code,
           to_json([status, legal_form, industry_code, municipality_code::VARCHAR]) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cvrNummer ORDER BY day)
)
SELECT cvrNummer, day AS valid_from, lead(day) OVER (PARTITION BY cvrNummer ORDER BY day) - 1 AS valid_to,
       status, legal_form, industry_code, municipality_code
FROM turns
QUALIFY state <> '[null,null,null,null]' AND day <= DATE '9999-12-31'
