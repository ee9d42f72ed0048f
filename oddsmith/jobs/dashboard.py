"""Export the dashboard's panel data as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.evaluation import bias, brier, browsing, calibration
from oddsmith.evaluation.forecasts import scored
from oddsmith.features.sentiment import daily_sentiment_vs_price
from oddsmith.ingestion.quality import replace_non_finite_with_null
from oddsmith.operators.frames import summarise, union_all
from oddsmith.runtime import map_concurrently
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace


def build_panels(tables: Tables) -> dict[str, DataFrame]:
    """Build a DataFrame for each of the eight panels, keyed by panel name."""
    predictions = tables["predictions"]
    markets = tables["markets"]
    forecasts = scored(predictions)
    return {
        "overview": browsing.latest_predictions(predictions, markets),
        "calibration": calibration.calibration_curve(forecasts),
        "brier": brier.brier_summary(forecasts),
        "bias": bias.favorite_longshot_bias(forecasts),
        "sentiment": daily_sentiment_vs_price(
            tables["sentiment_scores"], tables["price_history"]
        ),
        "importance": browsing.get_latest_feature_importance(tables["model_metadata"]),
        "horizons": brier.compute_brier_by_horizon(forecasts, markets),
        "efficiency": bias.category_bias(forecasts, markets),
    }


def export_dashboard(tables: Tables, workspace: Workspace) -> DataFrame:
    """Write a JSON Lines directory per panel, then read each back and return its record count.

    The export is published atomically once all panels are written, so readers never see a mix of
    old and new data.
    """
    with workspace.output("dashboard").publish() as output_dir:

        def export_panel(panel: tuple[str, DataFrame]) -> DataFrame:
            name, df = panel
            replace_non_finite_with_null(df).write.json(
                f"{output_dir}/{name}", ignoreNullFields=False
            )
            return summarise(
                tables.spark.read.json(
                    f"{output_dir}/{name}", df.schema, mode="FAILFAST"
                ),
                [],
                panel=f"'{name}'",
                n_records="count(*)",
                n_samples=(
                    "sum(n_samples)" if "n_samples" in df.columns else "bigint(NULL)"
                ),
            )

        return union_all(
            map_concurrently(tables.spark, export_panel, build_panels(tables).items())
        )
