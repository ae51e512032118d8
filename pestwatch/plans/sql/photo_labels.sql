WITH s AS (SELECT url, logits FROM photo_scores)
SELECT url,
    CASE WHEN len(logits) = 0 THEN NULL WHEN logits[1] >= logits[2] THEN 'invasive' ELSE 'non_invasive' END AS label,
    CASE WHEN len(logits) = 0 THEN NULL ELSE CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE) END AS margin
FROM s
