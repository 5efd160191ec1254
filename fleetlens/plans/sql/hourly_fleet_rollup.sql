-- Hourly per-region health rollup.
SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region,
       count(*) AS readings, avg(temp_c) AS avg_temp_c, max(temp_c) AS max_temp_c,
       avg(cpu_load) AS avg_cpu_load, max(cpu_load) AS max_cpu_load,
       count(*) FILTER (WHERE (coalesce(cpu_load > 90, false) OR coalesce(temp_c > 90, false))) AS anomaly_count, count(DISTINCT host_id) AS hosts
FROM hot_metrics WHERE timestamp IS NOT NULL GROUP BY ALL
