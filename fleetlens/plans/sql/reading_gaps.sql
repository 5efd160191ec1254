-- Silences of more than two hours between a host's consecutive times.
WITH p AS (SELECT DISTINCT host_id, timestamp FROM hot_metrics
           WHERE host_id IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT host_id, lag(timestamp) OVER (PARTITION BY host_id ORDER BY timestamp) AS gap_start,
             timestamp AS gap_end FROM p)
SELECT host_id, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM l WHERE epoch_us(gap_end) - epoch_us(gap_start) > 7200000000
