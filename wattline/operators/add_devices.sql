-- Valid device requests with dense new dev_ids in request order (DuckDB dialect).
WITH valid AS (
    SELECT r.* FROM device_requests r
    WHERE regexp_matches(r.dev_name, '\S') AND length(r.dev_name) <= 50
      AND EXISTS (SELECT 1 FROM appliance_models m WHERE m.mid = r.mid)
      AND EXISTS (SELECT 1 FROM service_locations l JOIN customers c ON l.cid = c.cid
                  WHERE l.lid = r.lid AND l.cid = r.cid)
), start AS (
    SELECT coalesce(max(dev_id), 0) AS m FROM devices
)
SELECT request_id, CAST(m + row_number() OVER (ORDER BY request_id) AS BIGINT) AS dev_id,
       dev_name, mid, lid
FROM valid, start
