-- Every overheating or overloaded reading of the hot store.
SELECT timestamp, host_id, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, temp_c, cpu_load
FROM hot_metrics
WHERE (coalesce(cpu_load > 90, false) OR coalesce(temp_c > 90, false))
