-- Row count of every table (DuckDB dialect).
SELECT 'appliance_models' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM appliance_models
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'service_locations', count(*) FROM service_locations
UNION ALL SELECT 'devices', count(*) FROM devices
UNION ALL SELECT 'device_events', count(*) FROM device_events
UNION ALL SELECT 'hourly_prices', count(*) FROM hourly_prices
UNION ALL SELECT 'signup_requests', count(*) FROM signup_requests
UNION ALL SELECT 'location_requests', count(*) FROM location_requests
UNION ALL SELECT 'device_requests', count(*) FROM device_requests
UNION ALL SELECT 'removal_requests', count(*) FROM removal_requests
UNION ALL SELECT 'login_attempts', count(*) FROM login_attempts
UNION ALL SELECT 'meter_uploads', count(*) FROM meter_uploads
