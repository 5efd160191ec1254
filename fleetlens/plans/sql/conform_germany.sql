-- Germany feed conformed to the canonical columns.
SELECT node_name AS host_id, to_timestamp(epoch_time) AS timestamp,
       round(temp_kelvin - CAST(273.15 AS DOUBLE), 1) AS temp_c, CAST(NULL AS DOUBLE) AS cpu_load,
       CAST(NULL AS DOUBLE) AS voltage, CAST(power_watts AS DOUBLE) AS power_watts
FROM de_readings
