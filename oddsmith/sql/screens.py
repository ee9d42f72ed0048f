"""Predefined queries for ``SqlQueryRunner``."""

from oddsmith.functions.numbers import snap_to_zero

# Latest forecast per market and model as of :day, filtered to :model unless it is null. Each is
# joined with the market's price and the model's historical accuracy in the same probability bin.
MARKET_SCREEN = f"""
WITH numbered AS (
    SELECT *, probability_bin(predicted_probability) AS bin,
           row_number() OVER (PARTITION BY market_id, model_name
                              ORDER BY prediction_date DESC, prediction_id DESC) AS age
    FROM predictions
    WHERE predicted_probability BETWEEN 0 AND 1 AND prediction_date <= :day
      AND (:model IS NULL OR model_name = :model))
SELECT market_id, model_name, question, prediction_id, prediction_date, predicted_probability, bin,
       nvl(record.n_samples, 0) AS bin_samples, {snap_to_zero("record.brier_score")} AS bin_brier,
       current_price, {snap_to_zero("price_momentum_7d")} AS price_momentum_7d, volatility_7d,
       {snap_to_zero("predicted_probability - current_price")} AS edge
FROM numbered
JOIN markets USING (market_id)
LEFT JOIN price_features(:day) USING (market_id)
LEFT JOIN bin_records(:day) AS record USING (model_name, bin)
WHERE age = 1
"""
