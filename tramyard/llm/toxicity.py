"""Detect toxic passages and combine their statistical significance into a score per text.

1. Each word is assigned the log-odds of appearing in a toxic text, under Dirichlet priors.
2. A linear scan finds every maximal-scoring passage, regardless of the surrounding text's length.
3. An extreme-value distribution fitted on non-toxic texts gives each passage a p-value.
4. A text's p-values are multiplied, and logistic regression maps the product to a probability.

Training uses a bounded sample of the labelled texts. Scoring is a single pass with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tramyard.llm.arrays import to_list_array, splitmix64, slice_texts
from tramyard.llm.frames import (
    broadcast_model,
    deterministic_sample,
    row_key,
    materialize,
    sanitize_text,
    unpack_row,
    pack_row,
)
from tramyard.llm.segments import ChanceLaw, Segments, find_maximal_segments
from tramyard.llm.shingles import hash_shingles
from tramyard.llm.words import Words, unicode_words
from tramyard.operators.basics import aggregate_by

# Prefix lengths, in bytes, used as a word's stems. The whole word is the final level.
_STEM_BYTES = (4, 5, 6, 7, 8)

# A text contributes one vote to a stem per distinct word with that stem, up to this cap.
_MAX_VOTES = 3

# Prior probability that a term's toxic rate differs from that of its stem.
_DISTINCTIVE = 1e-3

# Per-word score penalty, which gives non-toxic text a negative drift so that passages terminate.
_COST_PER_WORD = 0.1

# Number of MinHash values per training text. Texts that match on any one are near-duplicates.
_N_MIN_HASHES = 4

_PREDICTION_SCHEMA = (
    "score double, passages array<struct<start bigint, end bigint, p_value double>>"
)


class _TermVotes(NamedTuple):
    """Each text's distinct `terms` at one level, their votes `n`, and each word's `entry` index."""

    terms: np.ndarray
    n: np.ndarray
    entry: np.ndarray


class Lexicon(NamedTuple):
    """Sorted stem and word hashes, with their vote counts from non-toxic and toxic texts."""

    terms: np.ndarray
    n_harmless: np.ndarray
    n_toxic: np.ndarray

    def segments(self, words: Words) -> Segments:
        """Find the maximal-scoring passages with a positive toxicity score."""
        encoded = pa.array(words.hashes()).dictionary_encode()
        indices = encoded.indices.to_numpy()
        prefixes = np.empty(len(encoded.dictionary), np.uint64)
        prefixes[indices] = words.heads(8)
        log_odds = self._log_odds(
            map(self._counts, _hash_terms(prefixes, encoded.dictionary.to_numpy()))
        )
        return find_maximal_segments(log_odds[indices] - _COST_PER_WORD, words.bounds)

    def segments_if_unseen(self, words: Words, toxic: bool) -> Segments:
        """Find passages in training texts that share a label, using leave-one-out counts."""
        label_mask = np.array([[not toxic], [toxic]])
        counts = (
            np.maximum(self._counts(votes.terms) - label_mask * votes.n, 0)[
                :, votes.entry
            ]
            for votes in _count_votes(words)
        )
        return find_maximal_segments(
            self._log_odds(counts) - _COST_PER_WORD, words.bounds
        )

    def _log_odds(self, counts: Iterable[np.ndarray]) -> np.ndarray:
        """Return posterior log-odds relative to the base rate, refined from shortest stem to word.

        A term's prior is a mixture of two Dirichlet densities: one concentrated at its stem's rate
        and one uniform. A word therefore inherits its stem's rate until its own counts rule it out.
        """
        n_votes = self.n_toxic + self.n_harmless
        log_factorial = np.cumsum(np.log(np.arange(n_votes.max(initial=0) + 2).clip(1)))
        rate = base_rate = (self.n_toxic.sum() + 1) / (n_votes.sum() + 2)
        for n_harmless, n_toxic in counts:
            n = n_toxic + n_harmless
            log_lik_uniform = (
                log_factorial[n_toxic]
                + log_factorial[n_harmless]
                - log_factorial[n + 1]
            )
            log_lik_stem = n_toxic * np.log(rate) + n_harmless * np.log1p(-rate)
            p_distinctive = _sigmoid(
                log_lik_uniform - log_lik_stem + _logit(_DISTINCTIVE)
            )
            rate = rate + (n > 0) * p_distinctive * ((n_toxic + 1) / (n + 2) - rate)
        return _logit(rate) - _logit(base_rate)

    def _counts(self, terms: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(terms, return_inverse=True)
        positions = np.searchsorted(self.terms, distinct)
        is_known = positions < np.searchsorted(self.terms, distinct, side="right")
        counts = np.zeros((2, len(distinct)), np.int64)
        counts[:, is_known] = (
            self.n_harmless[positions[is_known]],
            self.n_toxic[positions[is_known]],
        )
        return counts[:, inverse]


class ToxicityModel(NamedTuple):
    """Term statistics, the null distribution of passage scores, and the logistic coefficients."""

    lexicon: Lexicon
    chance: ChanceLaw
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Train a model on the texts in `docs` that have a 0/1 label in `labels` (`doc_id`, `toxic`).

    Training uses a deterministic sample of whole texts, capped at `max_examples` and `max_bytes`,
    which bounds the model size. Exact and near-duplicates count once. Null ids and labels are
    ignored, and an id with conflicting labels is treated as toxic. Without any toxic examples, the
    model scores every text below 0.5.
    """
    examples_df = _sample_training_examples(docs, labels, max_examples, max_bytes)
    counts_df = examples_df.mapInArrow(
        _count_terms, "term bigint, n_harmless bigint, n_toxic bigint"
    )
    totals_df = aggregate_by(
        counts_df, ["term"], a="int(sum(n_harmless))", b="int(sum(n_toxic))"
    )
    # Drop terms with a single vote, which cannot outweigh the prior.
    columns = totals_df.filter("a + b > 1").toArrow().sort_by("term").columns
    lexicon = Lexicon(*(column.to_numpy() for column in columns))
    return ToxicityModel(lexicon, *_calibrate(examples_df, lexicon))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.01
) -> DataFrame:
    """Add the columns `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and `passages`.

    `passages` lists the `start`, `end` (in code points, end exclusive) and `p_value` of every
    passage significant at `max_p_value`. Only `text` is read, so ids may be null or duplicated. A
    null or empty text scores the same as any text without passages. Other columns are preserved
    unless an output column has the same name. Empty input produces empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        slices = (texts[rows] for rows in slice_texts(texts))
        return pa.concat_arrays(
            [_predict_batch(part, model_bc.value, max_p_value) for part in slices]
        )

    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it in filters.
    scored_df = docs.select(
        pack_row(), predict.asNondeterministic()(sanitize_text()).alias("verdict")
    )
    score = col("verdict.score")
    passages = col("verdict.passages")
    return unpack_row(
        scored_df, score=score, predicted=(score >= 0.5).cast("int"), passages=passages
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows of `docs` predicted to be toxic, leaving the rest unchanged."""
    scored_df = score_toxicity(docs.select(pack_row(), "text"), model)
    return unpack_row(scored_df.filter("predicted = 0"))


def _predict_batch(
    texts: pa.Array, model: ToxicityModel, max_p_value: float
) -> pa.Array:
    words = unicode_words(texts)
    segments = model.lexicon.segments(words)
    surprisal = model.chance.surprise(segments.score, words.counts[segments.text])
    score = _sigmoid(
        model.intercept
        + model.slope * _aggregate_evidence(segments.text, surprisal, len(texts))
    )

    is_significant = surprisal >= -math.log(max_p_value)
    text_idx, start, end = words.spans(
        segments.first[is_significant], segments.last[is_significant]
    )
    passages = pa.record_batch(
        {"start": start, "end": end, "p_value": np.exp(-surprisal[is_significant])}
    )
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    columns = {
        "score": score,
        "passages": to_list_array(passages.to_struct_array(), offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample labelled texts, keeping those that rank first for their id and every MinHash value."""

    @arrow_udf("array<bigint>")
    def min_hashes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_min_hashes(texts[rows]) for rows in slice_texts(texts)]
        )

    valid_labels_df = labels.select("doc_id", "toxic").dropna()
    doc_labels_df = aggregate_by(
        valid_labels_df, ["doc_id"], toxic="max(boolean(toxic))"
    )
    sampled_df = broadcast(
        deterministic_sample(doc_labels_df, xxhash64("doc_id"), max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(sampled_df, "doc_id")
    columns = {
        "text": sanitize_text(),
        "turn": struct(
            row_key().alias("key"), monotonically_increasing_id().alias("copy")
        ),
        "marks": array_append(min_hashes(sanitize_text()), xxhash64("doc_id")),
    }
    candidates_df = materialize(labelled_df.withColumns(columns), "examples")

    dedup_keys_df = candidates_df.selectExpr(
        "turn", "octet_length(text) AS n_bytes", "posexplode(marks)"
    )
    first_per_key_df = aggregate_by(
        dedup_keys_df, ["pos", "col"], winner="min(struct(turn, n_bytes))"
    )
    # At most one text remains per sampled id, which bounds the unpartitioned window.
    selected_df = (
        aggregate_by(
            first_per_key_df.select("winner.*"), ["turn", "n_bytes"], n_won="count(*)"
        )
        .filter(f"n_won > {_N_MIN_HASHES}")
        .selectExpr("turn", "sum(n_bytes) OVER (ORDER BY turn) AS n_bytes_so_far")
        .filter(f"n_bytes_so_far <= {max_bytes}")
    )
    selected_keys_df = broadcast(materialize(selected_df.select("turn"), "chosen"))
    return candidates_df.join(selected_keys_df, "turn", "semi").select("text", "toxic")


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    text_idx, hashes = hash_shingles(texts, 5)
    signatures = np.full((_N_MIN_HASHES, len(texts)), np.iinfo(np.int64).max)
    for row in signatures:
        hashes = splitmix64(hashes)
        np.minimum.at(row, text_idx, hashes.view(np.int64))
    return to_list_array(
        signatures.T.ravel(), np.arange(len(texts) + 1) * _N_MIN_HASHES
    )


def _hash_terms(prefixes: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Return the stem hashes of the 8-byte word `prefixes`, followed by the whole-word `hashes`."""
    stems = [
        splitmix64(splitmix64(prefixes << np.uint64(64 - 8 * n)) + np.uint64(n))
        for n in _STEM_BYTES
    ]
    return [terms.view(np.int64) for terms in (*stems, hashes)]


def _tokenize_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Words, bool]]:
    for batch in batches:
        for toxic in (False, True):
            texts = batch["text"].filter(pc.equal(batch["toxic"], toxic))
            yield from (
                (unicode_words(texts[rows]), toxic) for rows in slice_texts(texts)
            )


def _count_votes(words: Words) -> Iterator[_TermVotes]:
    """Yield per-text term votes for each level, from the shortest stem to the whole word.

    A repeated word counts once, but distinct words sharing a stem each count. This lets the model
    learn a family of insults from a few texts, even if no two of them use the same variant.
    """
    text_idx = np.repeat(np.arange(len(words.counts)), words.counts)
    hashes = words.hashes()
    _, unique_idx, word_inverse, _ = np.unique_all(hashes.view(np.int64) + text_idx)
    for terms in _hash_terms(words.heads(8)[unique_idx], hashes[unique_idx]):
        unique_terms = np.unique_all(terms + text_idx[unique_idx])
        n_votes = np.minimum(unique_terms.counts, _MAX_VOTES)
        yield _TermVotes(
            terms[unique_terms.indices],
            n_votes,
            unique_terms.inverse_indices[word_inverse],
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield vote counts per term, pre-aggregated over each slice of texts."""
    for words, toxic in _tokenize_by_label(batches):
        for votes in _count_votes(words):
            terms, inverse = np.unique(votes.terms, return_inverse=True)
            n_votes = np.bincount(inverse, votes.n).astype(np.int64)
            counts = {"n_harmless": n_votes * (not toxic), "n_toxic": n_votes * toxic}
            yield pa.record_batch({"term": terms, **counts})


def _calibrate(
    examples_df: DataFrame, lexicon: Lexicon
) -> tuple[ChanceLaw, float, float]:
    """Fit the null distribution and logistic regression on the examples' leave-one-out scores."""
    lexicon_bc = broadcast_model(examples_df.sparkSession, lexicon)

    def score_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, toxic in _tokenize_by_label(batches):
            segments = lexicon_bc.value.segments_if_unseen(words, toxic)
            n_texts = len(words.counts)
            scores = to_list_array(
                segments.score, np.searchsorted(segments.text, np.arange(n_texts + 1))
            )
            label = np.full(n_texts, toxic)
            yield pa.record_batch(
                {"toxic": label, "n_words": words.counts, "scores": scores}
            )

    scored_df = examples_df.mapInArrow(
        score_examples, "toxic boolean, n_words bigint, scores array<double>"
    )
    return _fit_curves(scored_df.toArrow())


def _fit_curves(examples: pa.Table) -> tuple[ChanceLaw, float, float]:
    toxic = examples["toxic"].to_numpy()
    n_words = examples["n_words"].to_numpy()
    score_lists = examples["scores"].combine_chunks()
    text_idx = pc.list_parent_indices(score_lists).to_numpy()
    scores = score_lists.flatten().to_numpy()
    null_dist = ChanceLaw.fit(scores[~toxic[text_idx]], n_words[~toxic].sum())
    evidence = _aggregate_evidence(
        text_idx, null_dist.surprise(scores, n_words[text_idx]), len(examples)
    )
    return null_dist, *_fit_logistic(evidence, toxic)


def _aggregate_evidence(
    text_idx: np.ndarray, surprisal: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.log1p(np.bincount(text_idx, surprisal, n_texts))


def _fit_logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, with a weak prior towards non-toxic."""
    features = np.stack([np.ones(len(evidence)), evidence])
    prior_mean = np.array([-2.0, 0.0])
    l2_penalty = 0.1
    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        predicted = _sigmoid(weights @ features)
        gradient = features @ (predicted - toxic) + l2_penalty * (weights - prior_mean)
        hessian = features * (
            predicted * (1 - predicted)
        ) @ features.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.abs(step @ features).max(initial=0))
    return tuple(weights.round(6).tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _logit(probs: np.ndarray | float) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)
