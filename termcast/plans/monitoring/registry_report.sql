-- The last usable document of every model, with rounded metrics.
WITH documents AS (
    SELECT registry_id, saved_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM registry_docs
), fields AS (
    SELECT registry_id, saved_at,
        CASE WHEN json_type(doc, '$.model_name') = 'VARCHAR' THEN doc ->> '$.model_name' END AS model_name,
        CASE WHEN json_type(doc, '$.version') = 'VARCHAR' THEN doc ->> '$.version' END AS version,
        CASE WHEN json_type(doc, '$.best_model') = 'VARCHAR' THEN doc ->> '$.best_model' END AS best_model,
        CASE WHEN json_type(doc, '$.algorithms') = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(doc, '$.algorithms[*]'))
            THEN doc ->> '$.algorithms[*]' END AS algorithms,
        try_cast((doc -> '$.metrics.mae')::VARCHAR AS DOUBLE) AS mae,
        try_cast((doc -> '$.metrics.rmse')::VARCHAR AS DOUBLE) AS rmse,
        try_cast((doc -> '$.metrics.r2')::VARCHAR AS DOUBLE) AS r2,
        try_cast((doc -> '$.metrics.mape')::VARCHAR AS DOUBLE) AS mape
    FROM documents
)
SELECT model_name, registry_id, version, best_model, algorithms,
    CASE WHEN isfinite(mae) THEN round_even(mae, 2) END AS mae,
    CASE WHEN isfinite(rmse) THEN round_even(rmse, 2) END AS rmse,
    CASE WHEN isfinite(r2) THEN round_even(r2, 3) END AS r2,
    CASE WHEN isfinite(mape) THEN round_even(mape, 2) END AS mape
FROM fields
WHERE model_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, registry_id DESC) = 1
