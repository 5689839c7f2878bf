"""Streaming classification with a persisted decision tree model."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crosscut.operators.trees.features import (
    EmptyTrainingSetError,
    is_complete,
    with_vectors,
)
from crosscut.operators.trees.model import TreeModel
from crosscut.sources.batch_log import find_committed_attempt, write_once
from crosscut.streaming.job import StreamJob


class TreeScorer(StreamJob):
    """Appends ``(point_id, is_complete, prediction)`` exactly once for each ``(point_id, features)`` row.

    ``train`` is called only if ``folder`` has no saved model, so predictions stay consistent across restarts. If the
    training set is empty, all predictions in this run are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slots: int,
        train: Callable[[], TreeModel],
    ):
        super().__init__(spark, folder)
        with suppress(EmptyTrainingSetError):
            write_once(spark, f"{folder}/model", lambda path: train().save(path))
        model_path = find_committed_attempt(spark, f"{folder}/model")
        self.model = TreeModel.load(model_path) if model_path else None
        self.slots = slots

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Score incomplete rows as zero vectors to avoid a second scan; their predictions are discarded.
        features_df = stream_df.withColumn(
            "is_complete", is_complete(F.col("features"), self.slots)
        ).selectExpr(
            "point_id",
            "is_complete",
            f"IF(is_complete, features, array_repeat(0D, {self.slots})) AS features",
        )
        if self.model:
            scored_df = self.model.predict(with_vectors(features_df))
        else:
            scored_df = features_df.withColumn("prediction", F.lit(None).cast("double"))
        predictions_df = scored_df.selectExpr(
            "point_id", "is_complete", "IF(is_complete, prediction, NULL) AS prediction"
        )
        return predictions_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/predictions"
        )

    def result(self) -> DataFrame:
        schema = "point_id bigint, is_complete boolean, prediction double"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/predictions")
