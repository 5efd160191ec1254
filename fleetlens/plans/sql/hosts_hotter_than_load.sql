-- Per host, the mean residual of temperature against its region's line on CPU load.
WITH r AS (SELECT CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, host_id, temp_c, cpu_load FROM hot_metrics
           WHERE temp_c IS NOT NULL AND cpu_load IS NOT NULL),
f AS (SELECT region, covar_pop(cpu_load, temp_c) / var_pop(cpu_load) AS slope,
             avg(temp_c) - (covar_pop(cpu_load, temp_c) / var_pop(cpu_load)) * avg(cpu_load) AS intercept
      FROM r GROUP BY region HAVING count(*) >= 2 AND var_pop(cpu_load) > 0)
SELECT host_id, r.region, count(*) AS pairs,
       avg(temp_c - (intercept + slope * cpu_load)) AS mean_residual_c,
       avg(temp_c - (intercept + slope * cpu_load)) > 5.0 AS hotter
FROM r JOIN f ON r.region = f.region
WHERE host_id IS NOT NULL
GROUP BY host_id, r.region
