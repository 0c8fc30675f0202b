-- Each device's cost against the cheapest hour of every day (DuckDB dialect).
WITH prices AS (
    SELECT zcode, datehour, min(price) AS price
    FROM hourly_prices
    WHERE zcode IS NOT NULL AND price IS NOT NULL
    GROUP BY zcode, datehour
    HAVING count(DISTINCT price) = 1
), cheapest AS (
    SELECT zcode, CAST(datehour AS DATE) AS day, min(price) AS price
    FROM prices
    WHERE datehour = date_trunc('hour', datehour)
    GROUP BY zcode, CAST(datehour AS DATE)
), sums AS (
    SELECT c.cid, d.dev_id, CAST(sum(e.value) AS DECIMAL(20, 0)) AS priced_energy,
           CAST(sum(e.value * p.price) AS DECIMAL(29, 4)) AS cost,
           CAST(sum(e.value * m.price) AS DECIMAL(29, 4)) AS cheapest_cost
    FROM device_events e
    JOIN devices d ON e.dev_id = d.dev_id
    JOIN service_locations l ON d.lid = l.lid
    JOIN customers c ON l.cid = c.cid
    JOIN prices p ON p.zcode = l.zcode AND p.datehour = date_trunc('hour', e.created_at)
    JOIN cheapest m ON m.zcode = l.zcode AND m.day = CAST(e.created_at AS DATE)
    WHERE lower(strip_accents(e.label)) = 'energy use' AND e.value IS NOT NULL
    GROUP BY c.cid, d.dev_id
)
SELECT *, CAST(cost - cheapest_cost AS DECIMAL(30, 4)) AS saving FROM sums
