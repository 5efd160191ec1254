-- Mean CPU per exact timestamp and region over the newest 2,000 rows.
SELECT timestamp, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, avg(cpu_load) AS avg_cpu_load
FROM (SELECT * FROM hot_metrics ORDER BY timestamp DESC NULLS LAST, host_id ASC NULLS LAST, temp_c ASC NULLS LAST, cpu_load ASC NULLS LAST, voltage ASC NULLS LAST, power_watts ASC NULLS LAST LIMIT 2000) s
WHERE timestamp IS NOT NULL
GROUP BY ALL
ORDER BY timestamp, region
