-- Primary-key values held by two or more rows (DuckDB dialect).
SELECT 'appliance_models' AS table_name, CAST(mid AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n
FROM appliance_models GROUP BY mid HAVING count(*) > 1
UNION ALL
SELECT 'customers', CAST(cid AS VARCHAR), CAST(count(*) AS BIGINT)
FROM customers GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'service_locations', CAST(lid AS VARCHAR), CAST(count(*) AS BIGINT)
FROM service_locations GROUP BY lid HAVING count(*) > 1
UNION ALL
SELECT 'devices', CAST(dev_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM devices GROUP BY dev_id HAVING count(*) > 1
UNION ALL
SELECT 'device_events', CAST(eid AS VARCHAR), CAST(count(*) AS BIGINT)
FROM device_events GROUP BY eid HAVING count(*) > 1
UNION ALL
SELECT 'hourly_prices', strftime(datehour, '%Y-%m-%d %H:%M:%S') || '|' || CAST(zcode AS VARCHAR),
       CAST(count(*) AS BIGINT)
FROM hourly_prices GROUP BY datehour, zcode HAVING count(*) > 1
