-- USA feed conformed to the canonical columns.
SELECT instance_id AS host_id,
       CASE WHEN regexp_matches(time_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(time_utc AS TIMESTAMPTZ) END AS timestamp,
       round((temp_fahrenheit - 32) * 5 / 9, 1) AS temp_c, load_fraction * 100 AS cpu_load,
       voltage_v AS voltage, CAST(NULL AS DOUBLE) AS power_watts
FROM us_readings
