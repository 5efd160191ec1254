-- Anomalous readings per host with first and last time.
SELECT host_id, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, count(*) AS anomaly_rows, min(timestamp) AS first_at,
       max(timestamp) AS last_at, max(temp_c) AS max_temp_c
FROM hot_metrics WHERE (coalesce(cpu_load > 90, false) OR coalesce(temp_c > 90, false)) AND host_id IS NOT NULL GROUP BY host_id
