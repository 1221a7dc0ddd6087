WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, layer, step
                                 ORDER BY started DESC, (ended IS NULL), ended DESC, state DESC NULLS LAST,
                                          message DESC NULLS LAST) AS rn,
           count(DISTINCT started) OVER (PARTITION BY run_id, layer, step) AS attempts
    FROM etl_run_log
), steps AS (
    SELECT run_id, layer, step, coalesce(state, 'N/A') AS state,
           CASE WHEN ended IS NOT NULL THEN CAST(floor(epoch(ended) - epoch(started)) AS BIGINT) END AS duration_seconds,
           coalesce(message, 'N/A') AS message, attempts
    FROM ranked WHERE rn = 1
)
SELECT *, coalesce(sum(duration_seconds) OVER (PARTITION BY run_id), 0) AS run_total_seconds FROM steps
