-- Valid sign-ups with dense new cids in request order (DuckDB dialect).
WITH valid AS (
    SELECT * FROM signup_requests
    WHERE regexp_matches(username, '\S') AND length(username) BETWEEN 3 AND 25
      AND regexp_matches(email, '\S') AND length(email) BETWEEN 6 AND 40
      AND regexp_matches(password, '\S') AND length(password) BETWEEN 6 AND 40
      AND regexp_matches(confirm, '\S') AND confirm = password
), start AS (
    SELECT coalesce(max(cid), 0) AS m FROM customers
)
SELECT request_id, CAST(m + row_number() OVER (ORDER BY request_id) AS BIGINT) AS cid,
       username, email, sha256(password) AS hashed_password
FROM valid, start
