-- Pearson correlation of temperature and CPU per region.
SELECT CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(temp_c) > 0 AND var_pop(cpu_load) > 0
            THEN corr(temp_c, cpu_load) END AS correlation
FROM hot_metrics WHERE temp_c IS NOT NULL AND cpu_load IS NOT NULL GROUP BY ALL
