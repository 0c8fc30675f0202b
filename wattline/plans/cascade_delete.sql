-- Rows each stored table keeps after deleting appliance models 2 and 3 with their dependants (DuckDB dialect).
WITH gone_devices AS (
    SELECT dev_id FROM devices WHERE mid IN (2, 3)
)
SELECT 'appliance_models' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM appliance_models WHERE mid IS NULL OR mid NOT IN (2, 3)
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'service_locations', count(*) FROM service_locations
UNION ALL SELECT 'devices', count(*) FROM devices WHERE mid IS NULL OR mid NOT IN (2, 3)
UNION ALL SELECT 'device_events', count(*) FROM device_events e
          WHERE NOT EXISTS (SELECT 1 FROM gone_devices g WHERE g.dev_id = e.dev_id)
UNION ALL SELECT 'hourly_prices', count(*) FROM hourly_prices
