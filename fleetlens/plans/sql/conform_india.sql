-- India feed conformed to the canonical columns.
SELECT server_code AS host_id,
       CASE WHEN regexp_matches(timestamp_ist, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
            THEN timezone('Asia/Kolkata', TRY_CAST(timestamp_ist AS TIMESTAMP)) END AS timestamp,
       CAST(temp_celsius AS DOUBLE) AS temp_c, CAST(cpu_usage_percent AS DOUBLE) AS cpu_load,
       CAST(NULL AS DOUBLE) AS voltage, CAST(NULL AS DOUBLE) AS power_watts
FROM india_readings
