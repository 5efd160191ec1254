-- Overheating or overloaded readings among the newest 2,000.
SELECT timestamp, host_id, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, temp_c, cpu_load
FROM (SELECT * FROM hot_metrics ORDER BY timestamp DESC NULLS LAST, host_id ASC NULLS LAST, temp_c ASC NULLS LAST, cpu_load ASC NULLS LAST, voltage ASC NULLS LAST, power_watts ASC NULLS LAST LIMIT 2000) s
WHERE (coalesce(cpu_load > 90, false) OR coalesce(temp_c > 90, false))
