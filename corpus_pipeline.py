"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory, which
also contains `labels` and `benchmark`. Every stage except the last preserves its input columns.
Null and duplicate IDs, null and empty texts, and empty tables are handled as each operator documents.
"""

from pyspark.sql import DataFrame, SparkSession

from tramyard.llm.boilerplate import remove_boilerplate
from tramyard.llm.decontamination import drop_contaminated
from tramyard.llm.frames import read_table
from tramyard.llm.jobs import build_packing_layout, read_training_labels
from tramyard.llm.near_duplicates import drop_near_duplicates
from tramyard.llm.stages import run_stages
from tramyard.llm.toxicity import drop_toxic, fit_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, unless they occur only in duplicates of a few texts."""
    return remove_boilerplate(docs, count_as=None, count_copies_once=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a position in a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet for the next stage to read.

    If `work_dir` is set, outputs are kept there and a rerun on the same input skips completed stages.
    """
    return run_stages(spark, STAGES, sf_dir, ["labels", "benchmark"], work_dir)
