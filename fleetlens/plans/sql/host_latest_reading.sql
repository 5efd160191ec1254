-- Each host's newest reading.
SELECT host_id, timestamp, temp_c, cpu_load, voltage, power_watts, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region
FROM hot_metrics WHERE host_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY timestamp DESC NULLS LAST, host_id ASC NULLS LAST, temp_c ASC NULLS LAST, cpu_load ASC NULLS LAST, voltage ASC NULLS LAST, power_watts ASC NULLS LAST) = 1
