-- Maximal runs of hot timestamps per host.
WITH p AS (SELECT host_id, timestamp, count(*) FILTER (WHERE temp_c > 90) AS hot_readings,
                  max(temp_c) AS max_temp_c
           FROM hot_metrics
           WHERE host_id IS NOT NULL AND timestamp IS NOT NULL AND temp_c IS NOT NULL
           GROUP BY host_id, timestamp),
k AS (SELECT *, sum(CASE WHEN hot_readings = 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY host_id ORDER BY timestamp) AS cool_before FROM p)
SELECT host_id, min(timestamp) AS start_at, max(timestamp) AS end_at,
       sum(hot_readings) AS hot_readings, max(max_temp_c) AS max_temp_c
FROM k WHERE hot_readings > 0 GROUP BY host_id, cool_before
