-- Fixed 5-degree temperature bins per region.
SELECT CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region, CAST(5 * floor(temp_c / 5) AS DOUBLE) AS bin_low, count(*) AS readings
FROM hot_metrics WHERE temp_c IS NOT NULL GROUP BY ALL
