-- Every location that names an owner (DuckDB dialect).
SELECT lid, cid, unit, address, zcode, billing_begin_date, sq_footage, num_bedrooms, num_occupants
FROM service_locations
WHERE cid IS NOT NULL
