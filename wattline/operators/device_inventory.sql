-- Installed devices with model and address (DuckDB dialect).
SELECT l.cid, d.dev_id, d.dev_name, m.type, m.model_num, l.unit, l.address, l.zcode,
       l.unit || ', ' || l.address || ', ' || CAST(l.zcode AS VARCHAR) AS full_address
FROM devices d
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
JOIN appliance_models m ON d.mid = m.mid
