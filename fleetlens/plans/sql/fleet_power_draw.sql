-- Present power draw per region: each host's newest power reading, without hosts silent for over a day.
WITH n AS (SELECT host_id, timestamp, power_watts FROM hot_metrics
           WHERE host_id IS NOT NULL AND timestamp IS NOT NULL AND power_watts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY timestamp DESC, power_watts DESC) = 1),
p AS (SELECT *, epoch_us(max(timestamp) OVER ()) - epoch_us(timestamp) <= 86400000000 AS present FROM n)
SELECT CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, count(*) FILTER (present) AS hosts, sum(power_watts) FILTER (present) / 1000 AS draw_kw, max(timestamp) AS as_of, count(*) FILTER (NOT present) AS silent_hosts
FROM p GROUP BY ALL
