-- Each run's r2 against the one before it and the best before it.
WITH runs AS (
    SELECT id, model_version, try_strptime(training_date, '%Y-%m-%d %H:%M:%S') AS trained_at, r2
    FROM model_history
    WHERE model_version IS NOT NULL AND isfinite(r2)
        AND year(trained_at) > 0 AND strftime(trained_at, '%Y-%m-%d %H:%M:%S') = training_date
)
SELECT *, r2 - lag(r2) OVER timeline AS r2_change,
    max(r2) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_r2_before,
    best_r2_before IS NULL OR r2 > best_r2_before AS is_record
FROM runs
WINDOW timeline AS (PARTITION BY model_version ORDER BY trained_at, id)
