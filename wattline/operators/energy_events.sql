-- Energy-use readings under the store's comparison rule (DuckDB dialect).
SELECT e.eid, e.dev_id, e.label, e.value, e.created_at
FROM device_events e
WHERE lower(strip_accents(e.label)) = 'energy use'
