-- Stored label spellings and the known label each means (DuckDB dialect).
SELECT label,
       CASE lower(strip_accents(label))
            WHEN 'energy use' THEN 'energy use'
            WHEN 'switched on' THEN 'switched on'
            WHEN 'switched off' THEN 'switched off'
            WHEN 'door opened' THEN 'door opened'
            WHEN 'door closed' THEN 'door closed'
       END AS canonical,
       CAST(count(*) AS BIGINT) AS n_rows
FROM device_events
GROUP BY label
