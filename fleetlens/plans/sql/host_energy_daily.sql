-- Energy per host and UTC day: power changes evenly between readings, intervals split at midnight.
WITH p AS (SELECT host_id, epoch_us(timestamp) AS t1, avg(power_watts) AS watts, count(*) AS n FROM hot_metrics
           WHERE host_id IS NOT NULL AND timestamp IS NOT NULL AND power_watts IS NOT NULL
           GROUP BY ALL),
l AS (SELECT *, lag(t1) OVER w AS t0, lag(watts) OVER w AS w0 FROM p WINDOW w AS (PARTITION BY host_id ORDER BY t1)),
b AS (SELECT *, coalesce(t1 - t0 <= 7200000000, false) AS bridged, t1 // 86400000000 AS own FROM l),
parts AS (
  SELECT host_id, own AS d, n, watts, 0.0 AS kwh FROM b WHERE NOT bridged
  UNION ALL
  SELECT host_id, own, n, watts, (watts + w0) / 2 * (t1 - t0) / 3.6e12 FROM b WHERE bridged AND t0 // 86400000000 = own
  UNION ALL  -- from midnight to the later reading
  SELECT host_id, own, n, watts, (watts + w0 + (watts - w0) * (own * 86400000000 - t0) / (t1 - t0)) / 2 * (t1 - own * 86400000000) / 3.6e12
  FROM b WHERE bridged AND t0 // 86400000000 < own
  UNION ALL  -- from the earlier reading to midnight
  SELECT host_id, own - 1, 0, NULL, (w0 + w0 + (watts - w0) * (own * 86400000000 - t0) / (t1 - t0)) / 2 * (own * 86400000000 - t0) / 3.6e12
  FROM b WHERE bridged AND t0 // 86400000000 < own)
SELECT host_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(sum(n) AS BIGINT) AS readings, avg(watts) AS mean_watts, sum(kwh) AS energy_kwh
FROM parts GROUP BY ALL
