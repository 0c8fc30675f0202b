-- Pairs of locations whose addresses share seven of ten trigrams (DuckDB dialect).
WITH places AS (
    SELECT lid, lower(regexp_replace(unit, '[\s\p{Z}]+', '', 'g')) AS unit_mark,
           trim(regexp_replace(lower(unit || ', ' || address || ', ' || zcode), '[\s\p{Z}]+', ' ', 'g')) AS full_text
    FROM service_locations
    WHERE unit IS NOT NULL AND address IS NOT NULL AND zcode IS NOT NULL
), marked AS (
    SELECT lid, unit_mark, regexp_replace(full_text, '[^0-9]', '', 'g') AS digits,
           list_distinct(list_transform(range(1, length(full_text) - 1), lambda i: substring(full_text, i, 3))) AS grams
    FROM places
), compared AS (
    SELECT a.lid, b.lid AS similar_lid, len(list_intersect(a.grams, b.grams)) AS shared,
           len(a.grams) + len(b.grams) AS both_sizes, a.unit_mark = b.unit_mark AND a.digits = b.digits AS likely_same
    FROM marked a JOIN marked b ON a.lid < b.lid
)
SELECT lid, similar_lid, shared / (both_sizes - shared) AS similarity, likely_same
FROM compared
WHERE shared * 10 >= (both_sizes - shared) * 7
