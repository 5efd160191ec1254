-- Rows per UTC day and region.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, count(*) AS record_count
FROM hot_metrics GROUP BY ALL
