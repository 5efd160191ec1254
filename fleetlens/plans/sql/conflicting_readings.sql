-- Host and time pairs with more than one distinct row.
WITH v AS (SELECT host_id, timestamp, temp_c, cpu_load, voltage, power_watts, count(*) AS n
           FROM hot_metrics WHERE host_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
SELECT host_id, timestamp, count(*) AS variants, sum(n) AS rows,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM v GROUP BY host_id, timestamp HAVING count(*) > 1
