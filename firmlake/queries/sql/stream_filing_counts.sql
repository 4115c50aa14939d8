SELECT date_trunc('week', published_at)::DATE AS week_start, count(*) AS deliveries, count(DISTINCT _id) AS filings,
       count(DISTINCT _id) FILTER (amended) AS amendments,
       count(*) FILTER (timezone('UTC', fetched_at) > published_at + INTERVAL 24 HOUR) AS late_deliveries
FROM filing_rows WHERE _id IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
