"""DuckDB SQL for star-rating scores. The other text jobs need HTML5 decoding, which SQL lacks."""

STAR_RATING_SCORES = """
WITH checked AS (
    SELECT hit_id,
           CASE WHEN len(star_logits) = 5 AND len([x FOR x IN star_logits IF isfinite(x)]) = 5
                THEN star_logits END AS logits
    FROM posts
),
weighted AS (SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS w FROM checked)
SELECT hit_id,
       (w[1] + 2 * w[2] + 3 * w[3] + 4 * w[4] + 5 * w[5]) / list_sum(w) / 5 AS bert_score,
       list_position(logits, list_max(logits))::INT AS bert_label
FROM weighted
"""
