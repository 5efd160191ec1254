-- Live lines decoded to canonical readings, one row per line.
SELECT seq, host_id, timestamp, temp_c, cpu_load, voltage, power_watts FROM (SELECT seq, received_at, value, NOT ok AS not_json,
       CASE WHEN ok AND json_type(j, '$.host_id') = 'VARCHAR' THEN j->>'$.host_id' END AS host_id,
       CASE WHEN ok AND json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_matches(j->>'$.timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
            THEN timezone('UTC', TRY_CAST(j->>'$.timestamp' AS TIMESTAMP)) END AS timestamp,
       CASE WHEN ok AND json_type(j, '$.temp_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.temp_c' AS DOUBLE) END AS temp_c, CASE WHEN ok AND json_type(j, '$.cpu_load') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.cpu_load' AS DOUBLE) END AS cpu_load, CASE WHEN ok AND json_type(j, '$.voltage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.voltage' AS DOUBLE) END AS voltage, CASE WHEN ok AND json_type(j, '$.power_watts') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.power_watts' AS DOUBLE) END AS power_watts
FROM (SELECT *, CASE WHEN ok THEN value ELSE '{}' END AS j
      FROM (SELECT *, coalesce(value <> '' AND json_valid(value)
                               AND json_type(CASE WHEN value <> '' AND json_valid(value) THEN value ELSE '0' END) = 'OBJECT',
                               false) AS ok
            FROM live_lines) v) l) d
