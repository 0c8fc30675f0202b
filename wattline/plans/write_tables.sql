-- Rows written per stored table: every stored row (DuckDB dialect).
SELECT 'appliance_models' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM appliance_models
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'service_locations', count(*) FROM service_locations
UNION ALL SELECT 'devices', count(*) FROM devices
UNION ALL SELECT 'device_events', count(*) FROM device_events
UNION ALL SELECT 'hourly_prices', count(*) FROM hourly_prices
