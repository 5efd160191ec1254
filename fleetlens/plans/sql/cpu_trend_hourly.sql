-- Mean CPU and readings per UTC hour and region.
SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region,
       avg(cpu_load) AS avg_cpu_load, count(*) AS readings
FROM hot_metrics WHERE timestamp IS NOT NULL GROUP BY ALL
