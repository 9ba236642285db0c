"""Classify an alert's cause from its text, using naive Bayes on hashed bag-of-words features."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StringIndexer,
    VarianceThresholdSelector,
)
from pyspark.sql import DataFrame

from tramyard.functions.fields import ascii_upper

HAS_CAUSE = "coalesce(cause, '') NOT IN ('', 'UNKNOWN_CAUSE')"

_TEXT = ascii_upper("concat_ws(' ', header_text, description_text)")
_WORDS = rf"regexp_extract_all({_TEXT}, r'\p{{L}}{{2,}}', 0) AS words"


@dataclass(frozen=True)
class CauseModel:
    """Alert cause classifier. `stages` is the fitted pipeline, or None without training data."""

    stages: PipelineModel | None

    @classmethod
    def fit(cls, alerts: DataFrame) -> "CauseModel":
        """Train on alerts labelled with a `cause`. Deduplicate the input to one row per alert."""
        label_indexer = StringIndexer(inputCol="cause", outputCol="label").fit(alerts)
        if not label_indexer.labels:
            return cls(None)
        stages = [
            HashingTF(inputCol="words", outputCol="hashed", binary=True),
            # Drop unused hash buckets, which would otherwise absorb most of the smoothing mass.
            VarianceThresholdSelector(featuresCol="hashed", outputCol="features"),
            NaiveBayes(smoothing=0.3),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_cause",
                labels=label_indexer.labels,
            ),
        ]
        training_df = label_indexer.transform(alerts).selectExpr("label", _WORDS)
        return cls(Pipeline(stages=stages).fit(training_df))

    def predict(self, alerts: DataFrame) -> DataFrame:
        """Add `predicted_cause`, based only on `header_text` and `description_text`."""
        if self.stages is None:
            return alerts.selectExpr("*", "string(NULL) AS predicted_cause")
        scored = self.stages.transform(alerts.selectExpr("*", _WORDS))
        return scored.select(*alerts.columns, "predicted_cause")
