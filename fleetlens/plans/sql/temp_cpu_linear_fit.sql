-- Least-squares line of temperature on CPU per region.
WITH a AS (SELECT CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, count(*) AS pairs, covar_pop(cpu_load, temp_c) AS cxy,
                  var_pop(cpu_load) AS vx, var_pop(temp_c) AS vy,
                  avg(cpu_load) AS mx, avg(temp_c) AS my
           FROM hot_metrics WHERE temp_c IS NOT NULL AND cpu_load IS NOT NULL GROUP BY ALL)
SELECT region, pairs,
       CASE WHEN pairs >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN pairs >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM a
