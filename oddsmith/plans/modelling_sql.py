"""DuckDB SQL queries for the training data."""

from oddsmith.features.catalog import FEATURE_NAMES
from oddsmith.plans.shared_sql import LABELLED_MARKETS
from oddsmith.plans.store_sql import STORED_FEATURES

_DATASET = f"""{STORED_FEATURES}, {LABELLED_MARKETS},
dataset AS (
    SELECT snapshot_id, market_id, snapshot_date, y AS outcome, {", ".join(FEATURE_NAMES)}
    FROM stored_features JOIN labelled USING (market_id)
)"""

LOAD_TRAINING_DATASET = f"WITH {_DATASET} SELECT * FROM dataset"

CLASS_BALANCE = f"""
WITH {LABELLED_MARKETS}
SELECT y AS outcome, count(*) AS n_rows, count(DISTINCT market_id) AS n_markets,
       count(*) / sum(count(*)) OVER () AS share
FROM feature_store JOIN labelled USING (market_id) GROUP BY y
"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in FEATURE_NAMES
)
_STANDARDISED_COLUMNS = ", ".join(
    f"CASE WHEN min({name}) OVER () < max({name}) OVER ()"
    f" THEN ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () ELSE 0 END AS {name}"
    for name in FEATURE_NAMES
)
PREPARE_FEATURE_MATRIX = f"""
WITH {_DATASET}, filled AS (SELECT snapshot_id, outcome, {_IMPUTED_COLUMNS} FROM dataset)
SELECT snapshot_id, outcome, {_STANDARDISED_COLUMNS} FROM filled
"""
