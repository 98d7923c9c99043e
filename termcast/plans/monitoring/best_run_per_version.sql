-- The first run with the highest finite r2 of every version.
WITH counted AS (
    SELECT model_version, id, model_type, mae, rmse, r2, mape,
        count(*) OVER (PARTITION BY model_version) AS n_runs,
        count(*) OVER (PARTITION BY model_version, r2) AS n_tied
    FROM model_history
    WHERE model_version IS NOT NULL
)
SELECT * FROM counted
WHERE isfinite(r2)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY r2 DESC, id) = 1
