-- Locations of existing customers with their display name (DuckDB dialect).
SELECT l.cid, l.lid, l.unit, l.address, l.zcode, l.unit || ' ' || l.address AS location_name
FROM service_locations l
WHERE EXISTS (SELECT 1 FROM customers c WHERE c.cid = l.cid)
