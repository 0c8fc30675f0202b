-- Checks each new-device request fails (DuckDB dialect).
WITH checked AS (
    SELECT r.request_id, r.dev_name, r.mid, r.lid,
           r.dev_name IS NULL OR NOT regexp_matches(r.dev_name, '\S') AS no_name,
           EXISTS (SELECT 1 FROM appliance_models m WHERE m.mid = r.mid) AS known_model,
           EXISTS (SELECT 1 FROM service_locations l JOIN customers c ON l.cid = c.cid
                   WHERE l.lid = r.lid AND l.cid = r.cid) AS owned
    FROM device_requests r
)
SELECT request_id,
       list_filter([
           CASE WHEN no_name THEN 'dev_name:required' END,
           CASE WHEN NOT no_name AND length(dev_name) > 50 THEN 'dev_name:length' END,
           CASE WHEN NOT known_model THEN 'mid:choice' END,
           CASE WHEN NOT owned THEN 'lid:choice' END
       ], lambda x: x IS NOT NULL) AS errors
FROM checked
