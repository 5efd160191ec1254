-- The rows one batch load writes: the three conformed feeds.
SELECT server_code AS host_id,
       CASE WHEN regexp_matches(timestamp_ist, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
            THEN timezone('Asia/Kolkata', TRY_CAST(timestamp_ist AS TIMESTAMP)) END AS timestamp,
       CAST(temp_celsius AS DOUBLE) AS temp_c, CAST(cpu_usage_percent AS DOUBLE) AS cpu_load,
       CAST(NULL AS DOUBLE) AS voltage, CAST(NULL AS DOUBLE) AS power_watts
FROM india_readings
UNION ALL
SELECT instance_id AS host_id,
       CASE WHEN regexp_matches(time_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(time_utc AS TIMESTAMPTZ) END AS timestamp,
       round((temp_fahrenheit - 32) * 5 / 9, 1) AS temp_c, load_fraction * 100 AS cpu_load,
       voltage_v AS voltage, CAST(NULL AS DOUBLE) AS power_watts
FROM us_readings
UNION ALL
SELECT node_name AS host_id, to_timestamp(epoch_time) AS timestamp,
       round(temp_kelvin - CAST(273.15 AS DOUBLE), 1) AS temp_c, CAST(NULL AS DOUBLE) AS cpu_load,
       CAST(NULL AS DOUBLE) AS voltage, CAST(power_watts AS DOUBLE) AS power_watts
FROM de_readings
