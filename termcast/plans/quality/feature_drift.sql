-- Counts, means and the largest gap between the two cumulative distributions of each numeric feature.
WITH both_sides AS (
    SELECT true AS is_stored, * FROM terms_enrollment
    UNION ALL BY NAME
    SELECT DISTINCT false AS is_stored, * FROM term_updates
), cells AS (
    SELECT is_stored, feature, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT is_stored, COLUMNS('_population$|^total_students|credits$|^prev|trend$')::DOUBLE FROM both_sides)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (is_stored))))
), shares AS (
    SELECT *,
        count(x) FILTER (is_stored) OVER up_to / nullif(count(x) FILTER (is_stored) OVER whole, 0) AS stored_share,
        count(x) FILTER (NOT is_stored) OVER up_to
            / nullif(count(x) FILTER (NOT is_stored) OVER whole, 0) AS incoming_share
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x) FILTER (is_stored) AS n_stored, count(x) FILTER (NOT is_stored) AS n_incoming,
    avg(x) FILTER (is_stored) AS mean_stored, avg(x) FILTER (NOT is_stored) AS mean_incoming,
    max(abs(stored_share - incoming_share)) AS max_cdf_gap
FROM shares
GROUP BY feature
