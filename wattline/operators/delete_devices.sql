-- Outcome of each device removal request (DuckDB dialect).
WITH requests AS (
    SELECT request_id, cid,
           CASE WHEN regexp_matches(target_id, '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(target_id) AS BIGINT) END AS target
    FROM removal_requests WHERE kind = 'device'
), claims AS (
    SELECT r.request_id, r.target FROM requests r
    JOIN devices d ON d.dev_id = r.target
    JOIN service_locations l ON d.lid = l.lid AND l.cid = r.cid
    JOIN customers c ON l.cid = c.cid
), winners AS (
    SELECT min(request_id) AS request_id FROM claims GROUP BY target
)
SELECT r.request_id, EXISTS (SELECT 1 FROM winners w WHERE w.request_id = r.request_id) AS deleted
FROM requests r
