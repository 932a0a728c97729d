"""A toxicity classifier trained by positive-unlabelled (PU) learning on confirmed toxic and unlabelled texts.

Unlabelled text is a mix of toxic and clean in a known proportion, the class prior. The loss on clean text
can therefore be estimated without clean examples: it is the loss on unlabelled text minus the toxic
contribution. Overfitting drives that estimate below zero, in which case training takes a gradient ascent
step on it (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear in the scaled term frequencies of selected words and word prefixes within a window of words.
Overlapping windows cover the whole text, and their scores are max-pooled in both training and scoring,
so clean text around a toxic passage does not dilute it. Spark draws a bounded sample and selects the features
associated with toxic texts; numpy then fits their weights. Scoring is one narrow transformation over whole texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    HASH_MULTIPLIERS,
    sliding_uint64,
    batch_by_size,
    expand_runs,
    find_run_starts,
)
from tillhouse.llm.documents import doc_id, utf8_bytes
from tillhouse.llm.execution import prepare_session, checkpoint_to_scratch
from tillhouse.storage.scratch import release

PREFIX_BYTES = range(3, 13)
# A feature's value saturates at 1 + window size / WORDS_PER_MENTION occurrences.
WORDS_PER_MENTION = 200
# Windows overlap by half, so any passage of half this many words is fully contained in one of them.
WINDOW_WORDS = 300
# Feature selection thresholds: log-likelihood ratio and estimated precision.
LEAST_EVIDENCE, LEAST_PRECISION = 1.5, 0.4
STEPS = 200
LEARNING_RATE = 0.3
WEIGHT_DECAY = 1e-3
# The loss is (1 - p ** LOSS_POWER) / LOSS_POWER. It is bounded, which makes it robust to an inexact prior.
LOSS_POWER = 0.3

# Every byte of a non-ASCII character is treated as a letter.
_SEPARATOR_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_ROW_BITS, _SIEVE_BITS = 12, 18
_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias (the log-odds of a text with none of the features)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 30_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit a model on ``documents``, given the toxic fraction ``prior`` and ``confirmed`` toxic ``doc_id`` values.

    Samples up to ``max_confirmed`` confirmed documents and up to ``max_unlabelled`` of all documents, by
    id hash. Duplicate ids are reduced to their minimum text; null ids and ids with no matching document
    are ignored. If there are no confirmed documents, every text's score equals the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The class prior is a share between 0 and 1.")
    prepare_session(documents.sparkSession)
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    sample = checkpoint_to_scratch(
        _sample_training_data(documents, confirmed, max_confirmed, max_unlabelled)
    )
    num_toxic, num_unlabelled, total = sample.agg(
        count_if("toxic"), count_if("unlabelled"), F.count("*")
    ).first()

    sums = sample.mapInArrow(
        _sum_feature_values,
        "feature long, toxic double, unlabelled double, total double",
    )
    sums = sums.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "unlabelled", "total"))
    )
    observed = col("toxic")
    expected = col("total") * num_toxic / max(total, 1)
    meets_precision = (
        prior * observed * num_unlabelled
        > LEAST_PRECISION * col("unlabelled") * num_toxic
    )
    llr = when(
        (observed > expected) & meets_precision,
        observed * log(try_divide(observed, expected)) - observed + expected,
    )
    candidates = sums.select("feature", F.round(llr, 6).alias("evidence")).filter(
        f"evidence > {LEAST_EVIDENCE}"
    )
    selected = sorted(
        candidates.orderBy(desc("evidence"), "feature").limit(max_features).collect()
    )
    features = np.array([row[0] for row in selected], np.int64)
    llr_scores = np.array([row[1] for row in selected])

    schema = "doc_id long, toxic boolean, unlabelled boolean, window long, column int, value double"
    entries = sample.mapInArrow(
        partial(_iter_matrix_entries, features), schema
    ).toArrow()
    release(sample)
    entries = entries.sort_by(
        [("doc_id", "ascending"), ("window", "ascending"), ("column", "ascending")]
    )
    sample_sizes = {"toxic": num_toxic, "unlabelled": num_unlabelled}
    examples = [
        Examples.of(entries.filter(entries[name]), size)
        for name, size in sample_sizes.items()
    ]
    return ToxicityModel(
        features, *fit_weights(*examples, prior, WEIGHT_DECAY / llr_scores**2)
    )


def score(
    df: DataFrame, model: ToxicityModel, text_col: str = "text", output: str = "score"
) -> DataFrame:
    """Add an ``output`` column with the toxicity probability (0 to 1) of each text's highest-scoring window.

    The score depends only on the text. A null or empty text has no features, so it gets the model's lowest score.
    """
    prepare_session(df.sparkSession)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        row, window, feature, value = extract_features(
            texts.to_pylist(), model.features
        )
        window_scores = np.bincount(
            window, value * model.weights[np.searchsorted(model.features, feature)]
        )
        logits = np.zeros(len(texts))
        np.maximum.at(logits, row, window_scores[window])
        return pa.array(_sigmoid(logits + model.bias))

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it a second time.
    return df.withColumn(
        output, predict_toxicity.asNondeterministic()(utf8_bytes(text_col))
    )


def _sample_training_data(
    documents: DataFrame, confirmed: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    def sample_ids(df: DataFrame, limit: int, is_toxic: bool) -> DataFrame:
        ids = (
            df.select(doc_id())
            .dropna()
            .distinct()
            .orderBy(xxhash64("doc_id"))
            .limit(limit)
        )
        return ids.withColumns(
            {"toxic": lit(is_toxic), "unlabelled": lit(not is_toxic)}
        )

    # Small enough to broadcast: at most max_confirmed + max_unlabelled ids.
    ids = broadcast(
        sample_ids(confirmed, max_confirmed, True).union(
            sample_ids(documents, max_unlabelled, False)
        )
    )
    texts = documents.select(doc_id(), utf8_bytes("text").alias("text")).join(
        ids, "doc_id"
    )
    return texts.groupBy("doc_id").agg(
        F.min("text").alias("text"),
        F.max("toxic").alias("toxic"),
        F.max("unlabelled").alias("unlabelled"),
    )


def extract_features(
    texts: Sequence[bytes], only: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, window index, feature hash and feature value.

    If given, ``only`` restricts the result to those features. Window indices are global across all texts.
    """
    prefilter = np.full(1 << _SIEVE_BITS, only is None)
    if only is not None:
        prefilter[only >> 64 - _SIEVE_BITS] = True
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    parts = [(*np.empty((3, 0), np.int64), np.empty(0))]
    text_offset = 0
    window_offset = 0
    for chunk in batch_by_size(
        lowercased,
        lambda text: len(text) + (_BYTES_PER_BATCH >> _ROW_BITS),
        _BYTES_PER_BATCH,
    ):
        data, starts, ends, word_counts = _words(chunk)
        row, window_starts, window_sizes = _build_windows(word_counts)
        occurrences = []
        for positions, hashes in _iter_feature_hashes(data, starts, ends):
            is_candidate = prefilter[hashes >> 64 - _SIEVE_BITS]
            occurrences.append((positions[is_candidate], hashes[is_candidate]))
        for window, feature, count in _count_window_features(
            occurrences, window_starts, window_starts + window_sizes
        ):
            value = (
                np.minimum(count / (1 + window_sizes[window] / WORDS_PER_MENTION), 1)
                ** 2
            )
            mask = slice(None) if only is None else np.isin(feature, only)
            parts.append(
                (
                    row[window[mask]] + text_offset,
                    window[mask] + window_offset,
                    feature[mask],
                    value[mask],
                )
            )
        text_offset = text_offset + len(chunk)
        window_offset = window_offset + len(row)
    return tuple(map(np.concatenate, zip(*parts)))


def _words(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated texts, each word's start and end offsets, and each text's word count."""
    data = b" ".join(texts).translate(_SEPARATOR_TRANSLATION)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != 32, prepend=False, append=False)
    )
    starts = boundaries[::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return (
        data,
        starts,
        boundaries[1::2],
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )


def _build_windows(
    word_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, first word and size. A text's last window is shifted back to stay full-size."""
    stride = WINDOW_WORDS // 2
    size = np.minimum(word_counts, WINDOW_WORDS)
    max_start = word_counts - size
    row, window_idx = _enumerate_group_members(1 + -(-max_start // stride))
    return (
        row,
        (np.cumsum(word_counts) - word_counts)[row]
        + np.minimum(window_idx * stride, max_start[row]),
        size[row],
    )


def _enumerate_group_members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each member's group index and its position within the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]


def _count_window_features(
    occurrences: Sequence[tuple[np.ndarray, np.ndarray]],
    window_starts: np.ndarray,
    window_ends: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (window, feature, count) arrays, batched so that the window index fits in the sort key's low bits."""
    row_mask = (1 << _ROW_BITS) - 1
    for offset in range(0, len(window_starts), 1 << _ROW_BITS):
        batch = slice(offset, offset + (1 << _ROW_BITS))
        key_chunks = []
        for positions, hashes in occurrences:
            first_idx = np.searchsorted(positions, window_starts[batch])
            window, local_idx = _enumerate_group_members(
                np.searchsorted(positions, window_ends[batch]) - first_idx
            )
            key_chunks.append(
                hashes[first_idx[window] + local_idx] & ~row_mask | window
            )
        keys = np.sort(np.concatenate(key_chunks))
        starts = find_run_starts(keys)
        yield (keys[starts] & row_mask) + offset, keys[starts] & ~row_mask, np.diff(
            starts, append=len(keys)
        )


def _iter_feature_hashes(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word index, hash) arrays, first for whole words and then for each prefix length."""
    sizes = ends - starts
    uint64s = sliding_uint64(data, padding=8)
    masks = _BYTE_MASKS[np.minimum(sizes, 8)]
    head = uint64s[starts] & masks
    tail = uint64s[np.maximum(starts, ends - 8)] & masks
    word_keys = (
        head * HASH_MULTIPLIERS[1]
        + tail.byteswap() * HASH_MULTIPLIERS[2]
        + sizes.view(np.uint64)
    )
    yield np.arange(len(starts)), (word_keys * HASH_MULTIPLIERS[0]).view(np.int64)
    for size in PREFIX_BYTES:
        word_idx = np.flatnonzero(sizes > size)
        rest = (
            (uint64s[starts[word_idx] + 8] & _BYTE_MASKS[size - 8])
            * HASH_MULTIPLIERS[1]
            if size > 8
            else 0
        )
        yield word_idx, (
            ((head[word_idx] & _BYTE_MASKS[min(size, 8)]) + rest) * HASH_MULTIPLIERS[0]
        ).view(np.int64)


def _get_label_flags(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: batch[name].to_numpy(zero_copy_only=False)[rows]
        for name in ("toxic", "unlabelled")
    }


def _max_pool_features(texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, feature hash and the feature's maximum value over the text's windows."""
    parts = [(*np.empty((2, 0), np.int64), np.empty(0))]
    text_offset = 0
    for chunk in batch_by_size(texts, len, _BYTES_PER_BATCH):
        row, _, feature, value = extract_features(chunk)
        # Each feature's windows are already ordered, so a stable sort keeps a text's windows contiguous.
        order = np.argsort(feature, kind="stable")
        row, feature = row[order], feature[order]
        starts = find_run_starts(feature, row)
        parts.append(
            (
                row[starts] + text_offset,
                feature[starts],
                np.maximum.reduceat(value[order], starts),
            )
        )
        text_offset += len(chunk)
    return tuple(map(np.concatenate, zip(*parts)))


def _sum_feature_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, feature, value = _max_pool_features(batch["text"].to_pylist())
        features, column = np.unique(feature, return_inverse=True)
        flags = {**_get_label_flags(batch, row), "total": True}
        sums = {
            name: np.bincount(column, value * flag).astype(float)
            for name, flag in flags.items()
        }
        yield pa.record_batch({"feature": features, **sums})


def _iter_matrix_entries(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, window, feature, value = extract_features(
            batch["text"].to_pylist(), features
        )
        entries = {
            "window": window,
            "column": np.searchsorted(features, feature).astype(np.int32),
            "value": value,
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                **_get_label_flags(batch, row),
                **entries,
            }
        )


@dataclass(frozen=True, eq=False)
class Examples:
    """A sparse window-by-feature matrix in COO format, built from ``size`` texts.

    ``starts`` holds the first row of each text that has features. If it is None, each row is a separate text.
    """

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    starts: np.ndarray | None = None

    @classmethod
    def of(cls, entries: pa.Table, size: int) -> "Examples":
        """Build the matrix from entries sorted by ``doc_id`` and ``window``."""
        ids = entries["doc_id"].to_numpy()
        windows = find_run_starts(ids, entries["window"].to_numpy())
        rows = expand_runs(np.arange(len(windows)), windows, len(ids))
        return cls(
            size,
            rows,
            entries["column"].to_numpy(),
            entries["value"].to_numpy(),
            find_run_starts(ids[windows]),
        )

    def loss(self, parameters: np.ndarray, as_toxic: bool) -> tuple[float, np.ndarray]:
        """Return the mean loss and gradient with all texts labelled toxic or clean. The bias is the last parameter."""
        scores = np.bincount(self.rows, self.values * parameters[self.columns])
        starts = np.arange(len(scores)) if self.starts is None else self.starts
        text_idx = expand_runs(np.arange(len(starts)), starts, len(scores))
        pooled = np.maximum.reduceat(scores, starts)
        logits = np.pad(pooled, (0, self.size - len(pooled))) + parameters[-1]
        sign = 1 if as_toxic else -1
        label_probs = _sigmoid(sign * logits)
        logit_grads = -sign * label_probs**LOSS_POWER * (1 - label_probs) / self.size
        # Split each text's gradient evenly among the windows tied for its maximum score.
        is_max = scores == pooled[text_idx]
        window_grads = (
            logit_grads[text_idx] * is_max / np.bincount(text_idx, is_max)[text_idx]
        )
        weight_grads = np.bincount(
            self.columns, self.values * window_grads[self.rows], len(parameters) - 1
        )
        return (1 - label_probs**LOSS_POWER).mean() / LOSS_POWER, np.append(
            weight_grads, logit_grads.sum()
        )


def fit_weights(
    toxic: Examples, unlabelled: Examples, prior: float, decay: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimising the non-negative risk estimate with full-batch Adam."""
    parameters = np.append(np.zeros(len(decay)), np.log(prior / (1 - prior)))
    first_moment = second_moment = 0.0
    for step in range(1, STEPS + 1 if len(decay) else 0):
        _, toxic_grad = toxic.loss(parameters, as_toxic=True)
        unlabelled_risk, unlabelled_grad = unlabelled.loss(parameters, as_toxic=False)
        correction_risk, correction_grad = toxic.loss(parameters, as_toxic=False)
        clean_risk = unlabelled_risk - prior * correction_risk
        clean_grad = unlabelled_grad - prior * correction_grad
        grad = prior * toxic_grad + clean_grad if clean_risk >= 0 else -clean_grad
        grad[:-1] += decay * parameters[:-1]

        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        lr = LEARNING_RATE * min(1, 2 * (1 - step / STEPS))
        parameters -= (
            lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
