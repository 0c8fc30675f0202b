-- Each zip code's hourly prices as a JSON chart series (DuckDB dialect).
SELECT zcode,
       '{"labels":[' || string_agg('"' || strftime(datehour, '%Y-%m-%d %H:%M:%S') || '"', ','
                            ORDER BY datehour ASC NULLS FIRST, price ASC NULLS FIRST)
       || '],"data":[' || string_agg(coalesce(CAST(price AS VARCHAR), 'null'), ','
                            ORDER BY datehour ASC NULLS FIRST, price ASC NULLS FIRST)
       || ']}' AS json
FROM hourly_prices
WHERE zcode IS NOT NULL
GROUP BY zcode
