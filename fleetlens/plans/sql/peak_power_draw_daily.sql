-- Each region's highest simultaneous power draw per UTC day, and when it was first reached.
WITH p AS (SELECT host_id, timezone('UTC', timestamp) AS t, max(power_watts) AS w FROM hot_metrics
           WHERE host_id IS NOT NULL AND timestamp IS NOT NULL AND power_watts IS NOT NULL GROUP BY ALL),
f AS (SELECT CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, w, t AS a,
             least(t + INTERVAL 2 HOUR, coalesce(lead(t) OVER (PARTITION BY host_id ORDER BY t), t + INTERVAL 2 HOUR)) AS b FROM p),
-- The draw only rises when a reading begins; at midnight it is carried over.
m AS (SELECT DISTINCT region, a AS moment FROM f UNION SELECT DISTINCT region, date_trunc('day', b - INTERVAL 1 MICROSECOND) FROM f),
d AS (SELECT m.region, m.moment, sum(f.w) AS draw FROM m JOIN f ON f.region = m.region AND f.a <= m.moment AND m.moment < f.b GROUP BY ALL)
SELECT region, CAST(moment AS DATE) AS day, round(draw / 1000, 4) AS peak_kw, timezone('UTC', moment) AS peak_at
FROM d QUALIFY row_number() OVER (PARTITION BY region, CAST(moment AS DATE) ORDER BY round(draw, 4) DESC, moment) = 1
