SELECT * FROM detail_old
UNION ALL BY NAME
SELECT * REPLACE (if(isnan(speed_mbps), NULL, speed_mbps) AS speed_mbps) FROM detail_new
