-- Each distinct hot row once.
SELECT DISTINCT host_id, timestamp, temp_c, cpu_load, voltage, power_watts FROM hot_metrics
