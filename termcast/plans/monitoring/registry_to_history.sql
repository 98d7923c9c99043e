-- One history row per usable document, under the ids that follow the logged ones.
WITH documents AS (
    SELECT registry_id, saved_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM registry_docs
), fields AS (
    SELECT registry_id, saved_at,
        CASE WHEN json_type(doc, '$.model_name') = 'VARCHAR' THEN doc ->> '$.model_name' END AS model_name,
        CASE WHEN json_type(doc, '$.version') = 'VARCHAR' THEN doc ->> '$.version' END AS version,
        CASE WHEN json_type(doc, '$.best_model') = 'VARCHAR' THEN doc ->> '$.best_model' END AS best_model,
        try_cast((doc -> '$.metrics.mae')::VARCHAR AS DOUBLE) AS mae,
        try_cast((doc -> '$.metrics.rmse')::VARCHAR AS DOUBLE) AS rmse,
        try_cast((doc -> '$.metrics.r2')::VARCHAR AS DOUBLE) AS r2,
        try_cast((doc -> '$.metrics.mape')::VARCHAR AS DOUBLE) AS mape
    FROM documents
)
SELECT (SELECT coalesce(max(id), 0) FROM model_history) + row_number() OVER (ORDER BY saved_at, registry_id) AS id,
    registry_id, version AS model_version, best_model AS model_type,
    strftime(saved_at, '%Y-%m-%d %H:%M:%S') AS training_date,
    CASE WHEN isfinite(mae) THEN mae END AS mae,
    CASE WHEN isfinite(rmse) THEN rmse END AS rmse,
    CASE WHEN isfinite(r2) THEN r2 END AS r2,
    CASE WHEN isfinite(mape) THEN mape END AS mape,
    NULL::VARCHAR AS model_path
FROM fields
WHERE model_name IS NOT NULL
