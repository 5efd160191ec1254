-- The newest 2,000 hot rows with their newest-first rank.
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS LAST, host_id ASC NULLS LAST, temp_c ASC NULLS LAST, cpu_load ASC NULLS LAST, voltage ASC NULLS LAST, power_watts ASC NULLS LAST) AS INTEGER) AS rank,
       host_id, timestamp, temp_c, cpu_load, voltage, power_watts
FROM hot_metrics
QUALIFY rank <= 2000
