-- Registration rules each sign-up request breaks (DuckDB dialect).
WITH checked AS (
    SELECT request_id,
           username IS NULL OR NOT regexp_matches(username, '\S') AS no_user,
           email IS NULL OR NOT regexp_matches(email, '\S') AS no_email,
           password IS NULL OR NOT regexp_matches(password, '\S') AS no_password,
           confirm IS NULL OR NOT regexp_matches(confirm, '\S') AS no_confirm,
           username, email, password, confirm
    FROM signup_requests
)
SELECT request_id,
       list_filter([
           CASE WHEN no_user THEN 'username:required' END,
           CASE WHEN NOT no_user AND length(username) NOT BETWEEN 3 AND 25 THEN 'username:length' END,
           CASE WHEN no_email THEN 'email:required' END,
           CASE WHEN NOT no_email AND length(email) NOT BETWEEN 6 AND 40 THEN 'email:length' END,
           CASE WHEN no_password THEN 'password:required' END,
           CASE WHEN NOT no_password AND length(password) NOT BETWEEN 6 AND 40 THEN 'password:length' END,
           CASE WHEN no_confirm THEN 'confirm:required' END,
           CASE WHEN NOT no_confirm AND confirm IS DISTINCT FROM password THEN 'confirm:equal' END
       ], lambda x: x IS NOT NULL) AS errors
FROM checked
