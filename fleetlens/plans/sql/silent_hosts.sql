-- Hosts silent for more than an hour before the fleet's newest reading.
WITH r AS (SELECT max(timestamp) AS newest FROM hot_metrics),
h AS (SELECT host_id, max(timestamp) AS last_seen FROM hot_metrics
      WHERE host_id IS NOT NULL GROUP BY host_id HAVING max(timestamp) IS NOT NULL)
SELECT host_id, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, last_seen,
       CAST(floor((epoch_us(newest) - epoch_us(last_seen)) / 1000000) AS BIGINT) AS silent_seconds
FROM h, r WHERE epoch_us(newest) - epoch_us(last_seen) > 3600000000
