-- Every appliance model with its display name (DuckDB dialect).
SELECT mid, type, model_num, type || ' ' || model_num AS model_name
FROM appliance_models
