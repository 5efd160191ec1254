-- Per host and UTC day health.
SELECT host_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS readings,
       avg(temp_c) AS avg_temp_c, max(temp_c) AS max_temp_c,
       avg(cpu_load) AS avg_cpu_load, max(cpu_load) AS max_cpu_load,
       count(*) FILTER (WHERE (coalesce(cpu_load > 90, false) OR coalesce(temp_c > 90, false))) AS anomaly_count
FROM hot_metrics WHERE host_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
