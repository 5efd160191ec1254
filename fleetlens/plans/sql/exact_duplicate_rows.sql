-- Rows stored more than once.
SELECT host_id, timestamp, temp_c, cpu_load, voltage, power_watts, count(*) AS copies
FROM hot_metrics GROUP BY ALL HAVING count(*) > 1
