WITH judged AS (
    SELECT model_version, true_class = 'invasive' AS pest, CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE) AS margin
    FROM photo_scores JOIN photo_truth USING (url)
    WHERE len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]) AND true_class IN ('invasive', 'non_invasive')
),
pairs AS (
    SELECT a.model_version, avg(CASE WHEN a.margin > b.margin THEN 1.0 WHEN a.margin = b.margin THEN 0.5 ELSE 0.0 END) AS auc
    FROM judged a JOIN judged b ON a.model_version = b.model_version AND a.pest AND NOT b.pest
    GROUP BY a.model_version
),
counts AS (
    SELECT v.model_version, count(*) FILTER (pest AND margin >= 0) AS tp, count(*) FILTER (NOT pest AND margin >= 0) AS fp,
        count(*) FILTER (pest AND margin < 0) AS fn, count(*) FILTER (NOT pest AND margin < 0) AS tn
    FROM (SELECT DISTINCT model_version FROM photo_scores) v LEFT JOIN judged USING (model_version)
    GROUP BY v.model_version
)
SELECT model_version, tp, fp, fn, tn, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall, auc
FROM counts LEFT JOIN pairs USING (model_version)
