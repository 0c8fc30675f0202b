-- Locations whose zip code has no price (DuckDB dialect).
SELECT l.lid, l.cid, l.zcode
FROM service_locations l
WHERE NOT EXISTS (SELECT 1 FROM hourly_prices p WHERE p.zcode = l.zcode AND p.price IS NOT NULL)
