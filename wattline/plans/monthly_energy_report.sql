-- Each home's report for June 2024 (DuckDB dialect).
WITH readings AS (
    SELECT c.cid, l.lid, l.zcode, d.dev_id, e.value, date_trunc('hour', e.created_at) AS hour,
           strftime(e.created_at, '%Y-%m') AS month_year
    FROM device_events e
    JOIN devices d ON e.dev_id = d.dev_id
    JOIN service_locations l ON d.lid = l.lid
    JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use'
), prices AS (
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
), homes AS (
    SELECT r.cid, r.lid, r.zcode, sum(r.value) AS energy, sum(r.value * p.price) AS cost,
           sum(r.value * (p.price - m.price)) AS saving
    FROM readings r
    LEFT JOIN prices p ON p.zcode = r.zcode AND p.datehour = r.hour
    LEFT JOIN cheapest m ON m.zcode = r.zcode AND m.day = CAST(r.hour AS DATE)
    WHERE month_year = '2024-06'
    GROUP BY r.cid, r.lid, r.zcode
), previous AS (
    SELECT cid, lid, sum(value) AS energy FROM readings WHERE month_year = '2024-05' GROUP BY cid, lid
), medians AS (
    SELECT zcode, quantile_disc(energy, 0.5) AS energy FROM homes WHERE zcode IS NOT NULL GROUP BY zcode
), devices AS (
    SELECT cid, lid, dev_id, sum(value) AS energy FROM readings WHERE month_year = '2024-06'
    GROUP BY cid, lid, dev_id
    HAVING sum(value) IS NOT NULL
), top AS (
    SELECT * FROM devices
    QUALIFY row_number() OVER (PARTITION BY cid, lid ORDER BY energy DESC, dev_id) = 1
)
SELECT h.cid, h.lid, CAST(h.energy AS DECIMAL(20, 0)) AS energy, CAST(h.cost AS DECIMAL(29, 4)) AS cost,
       CAST(h.energy - b.energy AS DECIMAL(21, 0)) AS change,
       CAST(m.energy AS DECIMAL(20, 0)) AS zip_median, t.dev_id AS top_dev_id,
       CAST(t.energy AS DECIMAL(20, 0)) AS top_energy, CAST(h.saving AS DECIMAL(30, 4)) AS saving
FROM homes h
LEFT JOIN previous b ON b.cid = h.cid AND b.lid = h.lid
LEFT JOIN medians m ON m.zcode = h.zcode
LEFT JOIN top t ON t.cid = h.cid AND t.lid = h.lid
