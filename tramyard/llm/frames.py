"""Column expressions and DataFrame transformations shared by the corpus operators."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tramyard.operators.ordered import look_back, sum_before
from tramyard.session import create_scratch_dir, temporary_conf, materialize_to_parquet

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def fingerprint(text: Column) -> Column:
    """Return 128 bits of a text's SHA-256, enough to avoid collisions among trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def content_key(value: Column | str) -> Column:
    """Build a compact join key from two independent 64-bit hashes of a value of any type."""
    return array(*(xxhash64(lit(seed), value) for seed in (1, 2)))


def row_key() -> Column:
    """Fingerprint `doc_id` and `text`, to distinguish rows with null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return fingerprint(concat_ws(":", doc_id, "text"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text`, and recompute `n_chars` if that column exists."""
    length_columns = (
        {"n_chars": length(text).cast("long")} if "n_chars" in docs.columns else {}
    )
    return docs.withColumns({"text": text, **length_columns})


def pack_row() -> Column:
    """Pack all columns into a `row` struct, so they cannot collide with an operator's columns."""
    return struct("*").alias("row")


def unpack_row(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Reverse `pack_row` and add `new_columns`, replacing any columns with the same name."""
    row = col("row")
    fields = {name: row[name] for name in packed_df.schema["row"].dataType.names}
    columns = {
        name.lower(): value.alias(name)
        for name, value in (fields | new_columns).items()
    }
    return packed_df.select(*columns.values())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a table in shared storage and clean up its upstream shuffle files.

    The table survives executor loss, and gives Spark an accurate size for join planning.
    """
    return materialize_to(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


def materialize_to(df: DataFrame, folder: str) -> DataFrame:
    """Like `materialize`, but write to a new `folder` chosen by the caller."""
    with temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_to_parquet(df, folder)


def deterministic_sample(df: DataFrame, sample_hash: Column, n_rows: int) -> DataFrame:
    """Return up to `n_rows` rows with the smallest `sample_hash`, a 64-bit hash.

    Rows are prefiltered by a hash threshold. Otherwise every task would send its own top `n_rows`
    to a single task.
    """
    threshold = min((2 * n_rows + 100) * 2**64 // max(df.count(), 1), 2**64 - 1)
    return (
        df.filter(sample_hash <= threshold - 2**63).orderBy(sample_hash).limit(n_rows)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code, which executors may not have."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_position(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each `group_col` value, ordered by a hash of `id_cols`.

    Each group is split into hash ranges that are counted in parallel, so groups can be arbitrarily
    large. The numbering does not depend on the input partitioning.
    """
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = df.select(
        pack_row(),
        col(group_col).alias("member_of"),
        xxhash64(lit(output_col), *id_cols).alias("draw"),
        struct(*id_cols).alias("identity"),
    )
    range_bits = 64 - n_ranges.bit_length()
    numbered_df = look_back(
        hashed_df, ["member_of"], ["draw", "identity"], range_bits, n=sum_before("1L")
    )
    return unpack_row(numbered_df, **{output_col: coalesce("n", lit(0))})
