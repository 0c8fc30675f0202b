-- Each customer's three largest energy users, ties kept (DuckDB dialect).
WITH totals AS (
    SELECT c.cid, d.dev_id, CAST(SUM(e.value) AS DECIMAL(20, 0)) AS total_energy
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use'
    GROUP BY c.cid, d.dev_id
    HAVING SUM(e.value) IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY cid ORDER BY total_energy DESC) AS rnk FROM totals
)
SELECT cid, dev_id, total_energy, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= 3
