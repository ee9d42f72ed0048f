"""The fitted tree ensemble: scoring, inspection and persistence."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.models.regularised.binning import feature_array_sql
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.models.regularised.nodes import LEAF, NODE, Forest
from oddsmith.operators.summing import to_matrix
from oddsmith.runtime import share
from oddsmith.sources.files import HadoopDirectory
from oddsmith.sources.versions import VersionedOutput, read_document, write_json

NODE_SCHEMA = (
    "tree int, node int, n_rows bigint, gradient double, cover double, feature_name string,"
    " threshold double, missing_left boolean, gain double, leaf_value double"
)


def tree_margins(spark: SparkSession, nodes: np.ndarray, values: Column) -> Column:
    """Return a column with the margin (sum of leaf values) for each feature array in ``values``."""
    forest = share(spark, Forest(nodes))

    @F.arrow_udf("double")
    def tree_margin(values: pa.Array) -> pa.Array:
        n_features = len(values[0]) if len(values) else 1
        return pa.array(forest.value.margins(to_matrix(values, n_features)))

    return tree_margin(values)


@dataclass(frozen=True, eq=False)
class RegularisedTrees:
    """A fitted ensemble: the nodes of all trees, their hyperparameters and the feature names.

    Model size is bounded by the hyperparameters, regardless of the number of training rows.
    """

    nodes: np.ndarray
    settings: TreeSettings
    features: tuple[str, ...]

    def with_log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the log-odds of outcome 1 as ``output_col``. Supports streaming DataFrames."""
        values = F.expr(feature_array_sql(self.features))
        return df.withColumn(
            output_col, tree_margins(df.sparkSession, self.nodes, values)
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with trees numbered from 1.

        Split columns are null for leaves, and ``leaf_value`` is null for internal nodes.
        """
        nodes = self.nodes
        is_leaf = self.nodes["feature"] == LEAF

        def to_arrow(name: str, null_mask: np.ndarray | None = None) -> pa.Array:
            return pa.array(nodes[name].copy(), mask=null_mask)

        columns = {
            "tree": pa.array(np.cumsum(nodes["node"] == 1, dtype=np.int32)),
            **{
                name: to_arrow(name) for name in ("node", "n_rows", "gradient", "cover")
            },
            "feature_name": pa.array(self.features).take(to_arrow("feature", is_leaf)),
            **{
                name: to_arrow(name, is_leaf)
                for name in ("threshold", "missing_left", "gain")
            },
            "leaf_value": to_arrow("leaf_value", ~is_leaf),
        }
        return spark.createDataFrame(pa.table(columns), NODE_SCHEMA)

    def ranked_importance(
        self, importance_type: str = "gain"
    ) -> list[tuple[str, float]]:
        """Return the normalized importance of each feature used in a split, in descending order.

        ``importance_type`` is ``splits`` (split count), or ``gain`` or ``cover`` (mean per split).
        """
        if importance_type not in ("gain", "splits", "cover"):
            raise ValueError("importance_type must be one of gain, splits, cover")
        splits = self.nodes[self.nodes["feature"] != LEAF]
        used, inverse, scores = np.unique(
            splits["feature"], return_inverse=True, return_counts=True
        )
        if importance_type != "splits":
            scores = np.bincount(inverse, splits[importance_type]) / scores
        importances = zip(
            (self.features[idx] for idx in used), (scores / scores.sum()).tolist()
        )
        return sorted(importances, key=lambda item: (-item[1], item[0]))

    def save(self, path: str) -> None:
        """Save the node table with the hyperparameters and feature names."""
        spark = SparkSession.active()
        with VersionedOutput(spark, path).publish() as folder:
            self.node_table(spark).coalesce(1).write.parquet(f"{folder}/nodes")
            metadata = {"settings": asdict(self.settings), "features": self.features}
            write_json(spark, folder, "model.json", metadata)

    @staticmethod
    def is_saved_at(path: str) -> bool:
        """Return whether the latest model saved at ``path`` is a ``RegularisedTrees`` model."""
        spark = SparkSession.active()
        return HadoopDirectory(
            spark, VersionedOutput(spark, path).current_folder()
        ).exists("nodes")

    @classmethod
    def load(cls, path: str) -> RegularisedTrees:
        """Load the latest model saved at ``path``."""
        spark = SparkSession.active()
        folder = VersionedOutput(spark, path).current_folder()
        metadata = read_document(spark, folder, "model.json")
        nodes_df = (
            spark.read.schema(NODE_SCHEMA)
            .parquet(f"{folder}/nodes")
            .fillna(0)
            .fillna(False)
        )
        table = nodes_df.toArrow().sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        feature_indices = pc.index_in(
            table["feature_name"], pa.array(metadata["features"])
        )
        table = table.append_column("feature", feature_indices.fill_null(LEAF))
        nodes = np.zeros(len(table), NODE)
        for name in NODE.names:
            nodes[name] = table[name].to_numpy()
        return cls(
            nodes, TreeSettings(**metadata["settings"]), tuple(metadata["features"])
        )
