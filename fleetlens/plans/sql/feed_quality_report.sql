-- Per feed: rows and the rows a load keeps that still carry NULL hosts, times or temperatures,
-- repeats, and undecodable lines.
WITH d AS (SELECT seq, received_at, value, NOT ok AS not_json,
       CASE WHEN ok AND json_type(j, '$.host_id') = 'VARCHAR' THEN j->>'$.host_id' END AS host_id,
       CASE WHEN ok AND json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_matches(j->>'$.timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
            THEN timezone('UTC', TRY_CAST(j->>'$.timestamp' AS TIMESTAMP)) END AS timestamp,
       CASE WHEN ok AND json_type(j, '$.temp_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.temp_c' AS DOUBLE) END AS temp_c, CASE WHEN ok AND json_type(j, '$.cpu_load') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.cpu_load' AS DOUBLE) END AS cpu_load, CASE WHEN ok AND json_type(j, '$.voltage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.voltage' AS DOUBLE) END AS voltage, CASE WHEN ok AND json_type(j, '$.power_watts') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.power_watts' AS DOUBLE) END AS power_watts
FROM (SELECT *, CASE WHEN ok THEN value ELSE '{}' END AS j
      FROM (SELECT *, coalesce(value <> '' AND json_valid(value)
                               AND json_type(CASE WHEN value <> '' AND json_valid(value) THEN value ELSE '0' END) = 'OBJECT',
                               false) AS ok
            FROM live_lines) v) l)
SELECT 'india' AS feed, count(*) AS rows, count(*) FILTER (WHERE host_id IS NULL) AS null_host,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_time,
       count(*) FILTER (WHERE temp_c IS NULL) AS null_temp,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM india_readings) x) AS repeated_rows,
       0 AS undecodable
FROM (SELECT server_code AS host_id,
       CASE WHEN regexp_matches(timestamp_ist, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
            THEN timezone('Asia/Kolkata', TRY_CAST(timestamp_ist AS TIMESTAMP)) END AS timestamp,
       CAST(temp_celsius AS DOUBLE) AS temp_c, CAST(cpu_usage_percent AS DOUBLE) AS cpu_load,
       CAST(NULL AS DOUBLE) AS voltage, CAST(NULL AS DOUBLE) AS power_watts
FROM india_readings) a
UNION ALL
SELECT 'usa', count(*), count(*) FILTER (WHERE host_id IS NULL), count(*) FILTER (WHERE timestamp IS NULL),
       count(*) FILTER (WHERE temp_c IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM us_readings) x), 0
FROM (SELECT instance_id AS host_id,
       CASE WHEN regexp_matches(time_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(time_utc AS TIMESTAMPTZ) END AS timestamp,
       round((temp_fahrenheit - 32) * 5 / 9, 1) AS temp_c, load_fraction * 100 AS cpu_load,
       voltage_v AS voltage, CAST(NULL AS DOUBLE) AS power_watts
FROM us_readings) b
UNION ALL
SELECT 'germany', count(*), count(*) FILTER (WHERE host_id IS NULL), count(*) FILTER (WHERE timestamp IS NULL),
       count(*) FILTER (WHERE temp_c IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM de_readings) x), 0
FROM (SELECT node_name AS host_id, to_timestamp(epoch_time) AS timestamp,
       round(temp_kelvin - CAST(273.15 AS DOUBLE), 1) AS temp_c, CAST(NULL AS DOUBLE) AS cpu_load,
       CAST(NULL AS DOUBLE) AS voltage, CAST(power_watts AS DOUBLE) AS power_watts
FROM de_readings) c
UNION ALL
SELECT 'live', count(*), count(*) FILTER (WHERE host_id IS NULL), count(*) FILTER (WHERE timestamp IS NULL),
       count(*) FILTER (WHERE temp_c IS NULL),
       count(*) - (SELECT count(DISTINCT value) FROM live_lines), count(*) FILTER (WHERE not_json)
FROM d
