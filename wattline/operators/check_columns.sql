-- Stored rows breaking NOT NULL or declared text lengths (DuckDB dialect).
WITH checked AS (
    SELECT 'appliance_models' AS table_name, CAST(mid AS VARCHAR) AS row_key,
           list_filter([CASE WHEN mid IS NULL THEN 'mid:required' END,
                        CASE WHEN length(type) > 255 THEN 'type:length' END,
                        CASE WHEN length(model_num) > 255 THEN 'model_num:length' END,
                        CASE WHEN length(properties) > 255 THEN 'properties:length' END],
                       lambda x: x IS NOT NULL) AS errors
    FROM appliance_models
    UNION ALL
    SELECT 'customers', CAST(cid AS VARCHAR),
           list_filter([CASE WHEN cid IS NULL THEN 'cid:required' END,
                        CASE WHEN username IS NULL THEN 'username:required' END,
                        CASE WHEN length(username) > 50 THEN 'username:length' END,
                        CASE WHEN email IS NULL THEN 'email:required' END,
                        CASE WHEN length(email) > 100 THEN 'email:length' END,
                        CASE WHEN hashed_password IS NULL THEN 'hashed_password:required' END,
                        CASE WHEN length(hashed_password) > 255 THEN 'hashed_password:length' END],
                       lambda x: x IS NOT NULL)
    FROM customers
    UNION ALL
    SELECT 'service_locations', CAST(lid AS VARCHAR),
           list_filter([CASE WHEN lid IS NULL THEN 'lid:required' END,
                        CASE WHEN length(unit) > 255 THEN 'unit:length' END,
                        CASE WHEN length(address) > 255 THEN 'address:length' END],
                       lambda x: x IS NOT NULL)
    FROM service_locations
    UNION ALL
    SELECT 'devices', CAST(dev_id AS VARCHAR),
           list_filter([CASE WHEN dev_id IS NULL THEN 'dev_id:required' END,
                        CASE WHEN dev_name IS NULL THEN 'dev_name:required' END,
                        CASE WHEN length(dev_name) > 50 THEN 'dev_name:length' END],
                       lambda x: x IS NOT NULL)
    FROM devices
    UNION ALL
    SELECT 'device_events', CAST(eid AS VARCHAR),
           list_filter([CASE WHEN eid IS NULL THEN 'eid:required' END,
                        CASE WHEN length(label) > 255 THEN 'label:length' END],
                       lambda x: x IS NOT NULL)
    FROM device_events
    UNION ALL
    SELECT 'hourly_prices', strftime(datehour, '%Y-%m-%d %H:%M:%S') || '|' || CAST(zcode AS VARCHAR),
           list_filter([CASE WHEN datehour IS NULL THEN 'datehour:required' END,
                        CASE WHEN zcode IS NULL THEN 'zcode:required' END],
                       lambda x: x IS NOT NULL)
    FROM hourly_prices
)
SELECT DISTINCT table_name, row_key, errors FROM checked WHERE len(errors) > 0
