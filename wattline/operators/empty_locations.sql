-- Locations with no device installed (DuckDB dialect).
SELECT l.lid, l.cid, l.zcode
FROM service_locations l
WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.lid = l.lid)
