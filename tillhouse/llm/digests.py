"""Document fingerprints that stay close under edits: quartile bucket digests.

A window of five bytes slides over the text, and six triplets from it are hashed into buckets. The
digest keeps the quartile of each bucket's count, the ratios between the quartiles, and the text's
length on a logarithmic scale (Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash", 2013).
Digests are made in one narrow pass and compared with built-in functions.
"""

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    conv,
    least,
    lit,
    shiftrightunsigned,
    substring,
    zip_with,
)

from tillhouse.llm.arrays import batch_by_size
from tillhouse.llm.documents import utf8_bytes
from tillhouse.llm.execution import prepare_session

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
WINDOW_BYTES = 5
# A triplet is the window's first byte and two of the other four.
TRIPLET_OFFSETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
LENGTH_BASE = 1.5
HEADER_DIGITS = 4

# The most that each part of a digest adds to a difference.
OPPOSITE_QUARTILES = 6
LENGTH_STEP = 12
LENGTH_STEPS = 16
RATIO_STEP = 2
RATIO_STEPS = 15
MAX_DIGEST_DISTANCE = (
    BUCKETS * OPPOSITE_QUARTILES
    + LENGTH_STEP * LENGTH_STEPS
    + 2 * RATIO_STEP * RATIO_STEPS
)

_CHUNK, _TEXTS_AT_ONCE = 1 << 16, 256
# One odd 32-bit multiplier per triplet, the powers of Knuth's.
_SALTS = [
    np.uint32(pow(2654435761, number + 1, 2**32))
    for number in range(len(TRIPLET_OFFSETS))
]


def with_digest(
    rows: DataFrame, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add ``output``, the digest of the whole text as lower-case hex digits.

    Equal texts have equal digests. Null is the empty text, whose digest is all zeros. Texts of any
    length have a digest, but below some 50 bytes it says little.
    """
    prepare_session(rows.sparkSession)
    return rows.withColumn(
        output, arrow_udf(_compute_digest_array, "string")(utf8_bytes(text))
    )


def _compute_digest_array(texts: pa.Array) -> pa.Array:
    groups = batch_by_size(texts.to_pylist(), lambda text: 1, _TEXTS_AT_ONCE)
    return pa.array(
        [digest for group in groups for digest in _compute_digests(group)], pa.string()
    )


def _compute_digests(texts: list[bytes]) -> list[str]:
    counts = _bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[
        :, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]
    ]
    levels = sum(
        (counts > quartiles[:, [number]]).astype(np.uint8) for number in range(3)
    )
    body = (
        levels[:, 0::4] << 6
        | levels[:, 1::4] << 4
        | levels[:, 2::4] << 2
        | levels[:, 3::4]
    )
    ratios = quartiles[:, :2] * RATIO_STEPS // np.maximum(quartiles[:, 2:], 1)
    lengths = [int(math.log(len(text) + 1, LENGTH_BASE)) for text in texts]
    digests = np.column_stack([lengths, ratios[:, 0] << 4 | ratios[:, 1], body]).astype(
        np.uint8
    )
    return [digest.tobytes().hex() for digest in digests]


def _bucket_counts(texts: list[bytes]) -> np.ndarray:
    """Triplets per text and bucket. A window starts at every byte, and reads zeros beyond the text's end."""
    gap = bytes(WINDOW_BYTES - 1)
    data = np.frombuffer(gap.join([*texts, gap]), np.uint8)
    # Even segments are texts and odd ones the gaps between them, whose counts are discarded.
    edges = np.cumsum([0, *(size for text in texts for size in (len(text), len(gap)))])
    counts = np.zeros((2 * len(texts), BUCKETS), np.int64)
    for start in range(0, edges[-1], _CHUNK):
        end = min(start + _CHUNK, edges[-1])
        first = np.searchsorted(edges, start, "right") - 1
        last = np.searchsorted(edges, end)
        base = np.repeat(
            np.arange(last - first) * BUCKETS,
            np.diff(edges[first : last + 1].clip(start, end)),
        )
        window, size = (
            data[start : end + WINDOW_BYTES - 1].astype(np.uint32),
            end - start,
        )
        middle, high = window << 8, window << 16
        for (second, third), salt in zip(TRIPLET_OFFSETS, _SALTS):
            triplet = (
                window[:size]
                | middle[second : second + size]
                | high[third : third + size]
            )
            hits = np.bincount(
                base + (triplet * salt >> 32 - BUCKET_BITS),
                minlength=(last - first) * BUCKETS,
            )
            counts[first:last] += hits.reshape(-1, BUCKETS)
    return counts[::2]


def difference(left: Column, right: Column) -> Column:
    """From 0 for equal digests up to ``MAX_DIFFERENCE``. Null if either digest is null."""

    def numbers(start: int, digits: int) -> list[Column]:
        return [
            conv(substring(side, start + 1, digits), 16, -10).cast("long")
            for side in (left, right)
        ]

    def apart(start: int, digits: int) -> Column:
        ours, theirs = numbers(start, digits)
        return F.abs(ours - theirs)

    header = (
        least(apart(0, 2), lit(LENGTH_STEPS)) * LENGTH_STEP
        + (apart(2, 1) + apart(3, 1)) * RATIO_STEP
    )
    words = [
        numbers(start, 16)
        for start in range(HEADER_DIGITS, HEADER_DIGITS + BUCKETS // 2, 16)
    ]
    buckets = zip_with(*(array(*side) for side in zip(*words)), _quartile_distance)
    return aggregate(buckets, header, lambda total, part: total + part)


def _quartile_distance(ours: Column, theirs: Column) -> Column:
    """For 32 two-bit levels, the sum of 1 and 2 for levels that far apart, and of 6 for opposite ones."""
    pairs = lit(0x5555555555555555)
    changed = ours.bitwiseXOR(theirs)
    low = changed.bitwiseAND(pairs)
    high = shiftrightunsigned(changed, 1).bitwiseAND(pairs)
    # Where both bits differ the levels are 1 and 2, or 0 and 3. Their own two bits tell which.
    both = low.bitwiseAND(high)
    inner = ours.bitwiseXOR(shiftrightunsigned(ours, 1))
    weighted = [
        (low, 1),
        (high, 2),
        (both, OPPOSITE_QUARTILES - 3),
        (both.bitwiseAND(inner), 1 - OPPOSITE_QUARTILES),
    ]
    return reduce(add, [bit_count(bits) * weight for bits, weight in weighted])


def digest_similarity(left: Column, right: Column) -> Column:
    """From 1 for equal digests down to 0. Unrelated texts of one language come to about 0.8."""
    return 1 - difference(left, right) / MAX_DIGEST_DISTANCE
