-- The raw feeds in one table with the union of their columns.
SELECT 'india' AS feed, server_code, timestamp_ist, temp_celsius, cpu_usage_percent,
       NULL::VARCHAR AS instance_id, NULL::VARCHAR AS time_utc, NULL::BIGINT AS temp_fahrenheit,
       NULL::DOUBLE AS load_fraction, NULL::DOUBLE AS voltage_v, NULL::VARCHAR AS node_name,
       NULL::BIGINT AS epoch_time, NULL::BIGINT AS temp_kelvin, NULL::BIGINT AS power_watts
FROM india_readings
UNION ALL
SELECT 'usa', NULL, NULL, NULL, NULL, instance_id, time_utc, temp_fahrenheit, load_fraction, voltage_v,
       NULL, NULL, NULL, NULL FROM us_readings
UNION ALL
SELECT 'germany', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, node_name, epoch_time,
       temp_kelvin, power_watts FROM de_readings
