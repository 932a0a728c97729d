import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, frame, random_text
from tests.support import collect_sorted
from tillhouse.llm import digests
from tillhouse.llm.digests import BUCKETS, difference, digest_similarity, with_digest


def reference_levels(text):
    data = (text or "").encode()
    padded, counts = data + bytes(4), Counter()
    for exponent, (second, third) in enumerate(digests.TRIPLET_OFFSETS, start=1):
        for pos in range(len(data)):
            triplet = (
                padded[pos] | padded[pos + second] << 8 | padded[pos + third] << 16
            )
            counts[triplet * 2654435761**exponent % 2**32 * BUCKETS >> 32] += 1
    sorted_counts = sorted(counts[bucket] for bucket in range(BUCKETS))
    return [
        sum(counts[bucket] > sorted_counts[BUCKETS * k // 4 - 1] for k in (1, 2, 3))
        for bucket in range(BUCKETS)
    ]


def decode_levels(digest):
    return [level for digit in digest[4:] for level in divmod(int(digit, 16), 4)]


def reference_distance(left, right):
    bucket_distance = sum(
        [0, 1, 2, 6][abs(a - b)]
        for a, b in zip(decode_levels(left), decode_levels(right))
    )
    length_diff, *ratio_diffs = (
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((0, 2), (2, 3), (3, 4))
    )
    return bucket_distance + 12 * min(length_diff, 16) + 2 * sum(ratio_diffs)


def test_digests_and_distances_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 12_000),
        random_text(rng, 50),
        random_text(rng, 50),
        "one",
    ]
    pairs_df = frame(
        spark,
        zip(texts, texts[1:] + texts[:1], texts),
        "text string, other string, fingerprint string",
    )
    digests_df = with_digest(with_digest(pairs_df), "other", "others")
    for row in digests_df.withColumn(
        "apart", difference(col("fingerprint"), col("others"))
    ).collect():
        assert decode_levels(row.fingerprint) == reference_levels(row.text)
        assert row.apart == reference_distance(row.fingerprint, row.others)
        assert row.text or not row.fingerprint.strip("0")


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text, replacement = (random_text(random.Random(seed), 300) for seed in (1, 2))
    edits = [
        (prefix_len, text, replacement[:prefix_len] + text[prefix_len:])
        for prefix_len in (0, 50, 500, 5_000)
    ]
    digests_df = with_digest(
        with_digest(frame(spark, edits, "cut int, text string, edited string")),
        "edited",
        "others",
    )
    scores = [
        score
        for _, score in collect_sorted(
            digests_df.select(
                "cut", digest_similarity(col("fingerprint"), col("others"))
            )
        )
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] > 0


def test_similarity_is_bounded_and_propagates_nulls(spark):
    min_digest, max_digest = (lit(digit * (4 + BUCKETS // 2)) for digit in "0f")
    similarity_df = spark.range(1).select(
        digest_similarity(min_digest, max_digest),
        digest_similarity(min_digest, lit(None).cast("string")),
    )
    assert collect_sorted(similarity_df) == [(pytest.approx(0), None)]
    assert with_digest(frame(spark, [])).collect() == []
