-- Nearest-rank temperature percentiles per region.
WITH h AS (SELECT CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, temp_c, count(*) AS n FROM hot_metrics
           WHERE temp_c IS NOT NULL GROUP BY ALL),
c AS (SELECT region, temp_c, sum(n) OVER (PARTITION BY region ORDER BY temp_c) AS cum,
             sum(n) OVER (PARTITION BY region) AS total FROM h)
SELECT region, max(total) AS readings,
       min(temp_c) FILTER (WHERE cum >= 0.5 * total) AS p50_temp_c,
       min(temp_c) FILTER (WHERE cum >= 0.95 * total) AS p95_temp_c,
       min(temp_c) FILTER (WHERE cum >= 0.99 * total) AS p99_temp_c
FROM c GROUP BY region
