-- Rows, records, redeliveries, tombstones and payload repeats per topic.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM bus_messages),
rows_per AS (SELECT topic, count(*) AS rows FROM bus_messages GROUP BY topic),
rec AS (
  SELECT topic, count(*) AS records, CAST(sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS tombstones,
    count(value) - count(DISTINCT value) AS payload_repeats
  FROM r GROUP BY topic
)
SELECT topic, rows, records, rows - records AS redelivered, tombstones, CAST(payload_repeats AS BIGINT) AS payload_repeats
FROM rows_per JOIN rec USING (topic)
