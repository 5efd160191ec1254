-- Hours in which a region ran hotter than its hosts' own means, by three standard errors.
WITH e AS (SELECT *, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, avg(temp_c) OVER (PARTITION BY host_id) AS usual FROM hot_metrics
           WHERE host_id IS NOT NULL AND timestamp IS NOT NULL AND temp_c IS NOT NULL),
s AS (SELECT region, stddev_pop(temp_c - usual) AS s FROM e GROUP BY region),
h AS (SELECT region, timezone('UTC', date_trunc('hour', timezone('UTC', timestamp))) AS hour, count(*) AS readings, count(DISTINCT host_id) AS hosts,
             avg(temp_c) AS avg_temp_c, avg(usual) AS expected_temp_c FROM e GROUP BY ALL)
SELECT region, hour, readings, hosts, avg_temp_c, expected_temp_c,
       round(avg_temp_c - expected_temp_c - 3 * s / sqrt(readings), 9) > 0 AS site_wide
FROM h JOIN s USING (region)
