-- The hot store plus each distinct, not all-NULL archived row it lacks.
SELECT host_id, timestamp, temp_c, cpu_load, voltage, power_watts FROM hot_metrics
UNION ALL
(SELECT DISTINCT host_id, timestamp, temp_c, cpu_load, voltage, power_watts FROM (SELECT run_id,
       CASE WHEN ok AND json_type(j, '$.host_id') = 'VARCHAR' THEN j->>'$.host_id' END AS host_id,
       CASE WHEN ok AND json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_matches(j->>'$.timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
            THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMPTZ)
            WHEN ok AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN timezone('UTC', epoch_ms(CAST(CAST(j->>'$.timestamp' AS DOUBLE) AS BIGINT))) END AS timestamp,
       CASE WHEN ok AND json_type(j, '$.temp_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.temp_c' AS DOUBLE) END AS temp_c, CASE WHEN ok AND json_type(j, '$.cpu_load') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.cpu_load' AS DOUBLE) END AS cpu_load,
       CASE WHEN ok AND json_type(j, '$.voltage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.voltage' AS DOUBLE) END AS voltage, CASE WHEN ok AND json_type(j, '$.power_watts') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.power_watts' AS DOUBLE) END AS power_watts
FROM (SELECT *, CASE WHEN ok THEN line ELSE '{}' END AS j
      FROM (SELECT *, coalesce(json_valid(line)
                               AND json_type(CASE WHEN json_valid(line) THEN line ELSE '0' END) = 'OBJECT',
                               false) AS ok
            FROM archive_lines WHERE line <> '') v) a) r
 WHERE NOT (host_id IS NULL AND timestamp IS NULL AND temp_c IS NULL AND cpu_load IS NULL
            AND voltage IS NULL AND power_watts IS NULL)
 EXCEPT
 SELECT host_id, timestamp, temp_c, cpu_load, voltage, power_watts FROM hot_metrics)
