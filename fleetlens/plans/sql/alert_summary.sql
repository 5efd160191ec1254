-- Alert status with anomalous row and host counts.
SELECT CASE WHEN count(*) = 0 THEN 'waiting'
            WHEN count(*) FILTER (WHERE (coalesce(cpu_load > 90, false) OR coalesce(temp_c > 90, false))) > 0 THEN 'critical'
            ELSE 'normal' END AS status,
       count(*) AS rows,
       count(*) FILTER (WHERE (coalesce(cpu_load > 90, false) OR coalesce(temp_c > 90, false))) AS anomaly_count,
       count(DISTINCT host_id) FILTER (WHERE (coalesce(cpu_load > 90, false) OR coalesce(temp_c > 90, false))) AS anomaly_hosts
FROM (SELECT * FROM hot_metrics ORDER BY timestamp DESC NULLS LAST, host_id ASC NULLS LAST, temp_c ASC NULLS LAST, cpu_load ASC NULLS LAST, voltage ASC NULLS LAST, power_watts ASC NULLS LAST LIMIT 2000) s
