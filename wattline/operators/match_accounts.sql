-- The lowest account each login attempt opens (DuckDB dialect).
SELECT a.request_id, min(c.cid) AS cid, min(c.cid) IS NOT NULL AS matched
FROM login_attempts a
LEFT JOIN customers c
  ON regexp_matches(a.username, '\S') AND regexp_matches(a.password, '\S')
 AND lower(strip_accents(c.username)) = lower(strip_accents(a.username))
 AND c.hashed_password = sha256(a.password)
GROUP BY a.request_id
