-- Silences of more than six hours in each gateway's feeds.
WITH signals AS (
  SELECT gateway_id, 'bus_messages' AS feed, timestamp AS heard FROM bus_messages WHERE gateway_id IS NOT NULL
  UNION SELECT gateway_id, tool, captured_at FROM capture_lines
  UNION SELECT gateway_id, 'neighbor_polls', captured_at FROM neighbor_polls
  UNION SELECT gateway_id, 'interface_counters', captured_at FROM interface_counters
  UNION SELECT gateway_id, 'uplink_counters', captured_at FROM uplink_counters
  UNION SELECT gateway_id, 'flow_polls', captured_at FROM flow_polls
), followed AS (
  SELECT *, lead(heard) OVER (PARTITION BY gateway_id, feed ORDER BY heard) AS until FROM signals
), silent AS (
  SELECT *, epoch_us(until) - epoch_us(heard) AS micros FROM followed
  WHERE epoch_us(coalesce(until, (SELECT max(heard) FROM signals))) - epoch_us(heard) > 6 * 3600 * 1000000::BIGINT
)
SELECT gateway_id, feed, heard AS silent_from, until AS silent_until, micros // 1000000 AS seconds,
  NOT EXISTS (FROM signals o WHERE o.gateway_id = s.gateway_id AND o.feed <> s.feed AND o.heard > s.heard
              AND o.heard < coalesce(s.until, TIMESTAMPTZ '9999-01-01')) AS gateway_silent
FROM silent s
