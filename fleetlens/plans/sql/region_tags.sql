-- Every distinct host with its region.
SELECT host_id, CASE WHEN contains(host_id, 'IND') THEN 'India Lab' WHEN contains(host_id, 'us') THEN 'US Cloud' WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END AS region FROM (SELECT DISTINCT host_id FROM hot_metrics) h
