WITH arrived AS (
  SELECT c.*, COALESCE(a.arrived_at, c.ts) AS arrived_at
  FROM (SELECT DISTINCT * FROM auction_command) c LEFT JOIN command_arrival a USING (command_id)),
hours AS (SELECT date_trunc('hour', arrived_at) AS hour, MAX(ts) AS latest FROM arrived GROUP BY ALL),
marks AS (
  SELECT hour, MAX(latest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR AS watermark
  FROM hours)
SELECT a.*, m.watermark, CAST(floor((epoch_us(m.watermark) - epoch_us(a.ts)) / 1000000) AS BIGINT) AS late_seconds
FROM arrived a JOIN marks m ON m.hour = date_trunc('hour', a.arrived_at)
WHERE a.ts < m.watermark
