-- uses: layer_verdicts
WITH modes AS (
    SELECT *, 'collect_all' AS mode, true AS runs FROM layer_verdicts
    UNION ALL
    SELECT *, 'fail_fast', sum(failures) OVER (ORDER BY place) = failures FROM layer_verdicts
)
SELECT mode, layer, CASE WHEN runs THEN checks END AS checks_evaluated,
       CASE WHEN runs THEN checks - failures END AS checks_passed,
       CASE WHEN runs THEN failures END AS checks_failed,
       CASE WHEN NOT runs THEN 'skipped' WHEN failures = 0 THEN 'passed' ELSE 'failed' END AS status
FROM modes
