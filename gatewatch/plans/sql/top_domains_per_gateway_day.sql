-- Each gateway's five most queried lower-cased domains per UTC day.
@dns_lines@
, d AS (
  SELECT gateway_id, CAST(timezone('UTC', captured_at) AS DATE) AS day, lower(domain) AS domain, count(*) AS queries
  FROM dns_lines WHERE accepted AND domain <> '' GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY gateway_id, day ORDER BY queries DESC, domain) AS INTEGER) AS rank FROM d
)
SELECT gateway_id, day, rank, domain, queries FROM r WHERE rank <= 5
