"""Ready-to-run jobs that apply each corpus operator to a directory of `<table>.parquet` files."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from tramyard.llm.alignment import align_tokens, count_links, score_links
from tramyard.llm.boilerplate import remove_boilerplate
from tramyard.llm.decontamination import find_contamination
from tramyard.llm.frames import read_table, materialize
from tramyard.llm.jaccard_join import find_jaccard_components
from tramyard.llm.near_duplicates import find_duplicate_classes
from tramyard.llm.neighbours import build_index, search
from tramyard.llm.packing import split_into_pieces, pack_pieces
from tramyard.llm.secret_scan import BASE_RULES, scan_secrets
from tramyard.llm.sharding import assign_shards, shard_for_key
from tramyard.llm.spelled_tokens import load_tokenizer_pair
from tramyard.llm.token_files import read_token_files, write_token_files
from tramyard.llm.tokens import load_vocabulary
from tramyard.llm.toxicity import fit_toxicity, score_toxicity
from tramyard.llm.whitening import whiten
from tramyard.session import create_scratch_dir

# DuckDB SQL equivalent of `cleaned_lines`, using exact counts throughout.
CLEANED_LINES_SQL = """
    WITH lines AS (
        SELECT source, trim(unnest(string_split(text, chr(10))), e' \\t\\r') AS line
        FROM documents),
    widespread AS (
        SELECT coalesce(list(line), []) AS lines
        FROM (SELECT line FROM lines WHERE line <> ''
              GROUP BY line HAVING count(DISTINCT source) >= 4))
    SELECT doc_id,
           if(text IS NULL, NULL, coalesce(array_to_string(kept, chr(10)), '')) AS text,
           coalesce(len(own) - len(kept), 0) AS n_lines_removed
    FROM (SELECT doc_id, text, string_split(text, chr(10)) AS own,
                 [line FOR line IN own IF NOT list_contains(lines, trim(line, e' \\t\\r'))] AS kept
          FROM documents, widespread)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` as byte-level tokens, replacing each piece's token ids with a checksum."""
    vocabulary = load_vocabulary("byte_bpe_50k.json", end_id=0, folder=tokenizer_dir)
    return pack_pieces(_with_checksum(split_into_pieces(docs, vocabulary)))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those shared by many sources, from each document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines_removed")


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as `kind:start:end` spans, without exposing their values.

    Findings from the base rules are also counted and hashed. Reuse the same `ledger_dir` to scan
    incrementally, processing only what has changed since the previous run.
    """
    docs = read_table(spark, data_dir, "documents")
    reports = scan_secrets(docs, ledger_dir or create_scratch_dir(spark, "ledger"))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return reports.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes, each identified by its smallest `doc_id`."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def shard_plan(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard with `n_shards + 1` shards.

    `size` is the text's length in bytes plus a terminator. `law` names the assignment strategy:
    the shard depends only on the key.
    """
    content = coalesce("text", lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        materialize(entries, "entries"), n_shards, ties=["size", "text_crc32"]
    )
    return assigned.withColumn("grown_shard", shard_for_key("doc_id", n_shards + 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and locate toxic passages with a model trained without `held_out` labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    passages = transform("passages", lambda span: concat_ws(":", span.start, span.end))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        array_join(passages, ",").alias("passages"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding a deterministic 20% holdout used for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def token_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to Arrow files in `output_dir` and list the files' contents."""
    output_dir = output_dir or create_scratch_dir(spark, "tokens")
    vocabulary = load_vocabulary("word_bpe_49k.json", end_id=2, folder=tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    return _with_checksum(read_token_files(spark, output_dir))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the matched items and the spans to remove."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    spans = transform("spans", lambda span: concat_ws(":", span.start, span.end))
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        array_join(spans, ",").alias("spans"),
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component at Jaccard threshold 0.8."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document and score the alignment links by corpus support."""
    tokenizers = load_tokenizer_pair(
        "byte_bpe_50k.json", "piece_bpe_32k.model", tokenizer_dir
    )
    aligned = align_tokens(read_table(spark, data_dir, "documents"), tokenizers)

    def hash_groups(groups: pa.Array) -> pa.Array:
        texts = groups.cast(pa.binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(text).hexdigest() if text else "" for text in texts]
        )

    scored = score_links(aligned, count_links(aligned), hash_groups)
    return scored.withColumnRenamed("groups", "groups_sha256")


def whitened_components(
    spark: SparkSession, data_dir: str, n_components: int = 8
) -> DataFrame:
    """Return the first `n_components` whitened components of each embedding.

    Embeddings are first converted to fixed point with a large offset. `deviation` is the exact
    squared distance from the mean times `n` squared, or null on 64-bit overflow. Vectors that are
    excluded from whitening or exceed the fixed-point range produce no rows.
    """
    fixed_point = "transform(embedding, c -> IF(abs(c) < 9e15, floor(1024 * double(c)) + 100000, NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{fixed_point} AS x"
    )
    whitened, model, identity_error = whiten(vectors, "x", n_components)

    n = model.moments.n
    # Compute n * x - sum from the sum's quotient and remainder, since the sum itself may overflow.
    means = [divmod(int(total), n) for total in model.moments.sums]
    quotients, remainders = (
        lit([mean[i] for mean in means]).cast("array<bigint>") for i in (0, 1)
    )
    scaled = zip_with(
        "x", quotients, lambda x, q: try_multiply(try_subtract(x, q), lit(n))
    )
    deviation = aggregate(
        zip_with(scaled, remainders, try_subtract),
        lit(0).cast("bigint"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    with_deviation = whitened.filter("whitened IS NOT NULL").withColumn(
        "deviation", deviation
    )
    return with_deviation.select(
        "*", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(n).cast("bigint").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(identity_error).alias("identity_error"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
