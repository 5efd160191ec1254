-- Fleet KPIs and the newest reading's difference from each mean.
WITH s AS (SELECT * FROM (SELECT * FROM hot_metrics ORDER BY timestamp DESC NULLS LAST, host_id ASC NULLS LAST, temp_c ASC NULLS LAST, cpu_load ASC NULLS LAST, voltage ASC NULLS LAST, power_watts ASC NULLS LAST LIMIT 2000) t),
cur AS (SELECT temp_c AS ct, cpu_load AS cc FROM s ORDER BY timestamp DESC NULLS LAST, host_id ASC NULLS LAST, temp_c ASC NULLS LAST, cpu_load ASC NULLS LAST, voltage ASC NULLS LAST, power_watts ASC NULLS LAST LIMIT 1),
agg AS (SELECT avg(temp_c) AS avg_temp_c, avg(cpu_load) AS avg_cpu_load,
               coalesce(sum(power_watts), 0.0) / 1000 AS total_power_kw FROM s)
SELECT avg_temp_c, avg_cpu_load, total_power_kw, ct AS current_temp_c, cc AS current_cpu_load,
       ct - avg_temp_c AS temp_delta, cc - avg_cpu_load AS cpu_delta
FROM agg LEFT JOIN cur ON true
