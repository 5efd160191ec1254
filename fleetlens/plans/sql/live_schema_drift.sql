-- Keys and kinds of value in the live lines, and lines that lack an agreed key.
WITH o AS (SELECT seq, CASE WHEN json_valid(value) THEN value ELSE '0' END AS j FROM live_lines WHERE value <> ''),
ok AS (SELECT * FROM o WHERE json_type(j) = 'OBJECT'),
agreed AS (SELECT unnest(['host_id', 'timestamp', 'temp_c', 'cpu_load', 'voltage', 'power_watts']) AS key),
seen AS (SELECT seq, e.key AS key, CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind FROM ok, json_each(ok.j) e
         UNION ALL SELECT seq, key, 'absent' FROM ok, agreed WHERE NOT list_contains(json_keys(j), key))
SELECT key, kind, count(*) AS lines, min(seq) AS first_seq, max(seq) AS last_seq,
       coalesce(kind = CASE WHEN key IN ('host_id', 'timestamp') THEN 'string' WHEN key IN (SELECT key FROM agreed) THEN 'number' END, false) AS expected
FROM seen GROUP BY ALL
