-- Per site: enough rows to analyse (24) and feature rows to train (100).
WITH c AS (SELECT site, count(*) AS n_rows FROM hourly_history GROUP BY site)
SELECT site, n_rows, greatest(n_rows - 24, 0) AS n_feature_rows, n_rows >= 24 AS analysis_ok,
       greatest(n_rows - 24, 0) >= 100 AS training_ok,
       CASE WHEN n_rows >= 24 AND greatest(n_rows - 24, 0) >= 100 THEN 'ok'
            WHEN n_rows >= 24 THEN 'too_few_for_training' ELSE 'too_few_for_analysis' END AS status
FROM c
