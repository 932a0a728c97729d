"""Tests comparing offset-based word tokenization with Python's built-in split, using synthetic text."""

import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tillhouse.llm.recompression import _assign_window_ids
from tillhouse.llm.words import Words, split_words


def test_splits_on_ascii_whitespace_only():
    rng = random.Random(0)
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, random_text(rng, 30_000), *EDGE_CASE_TEXTS]
    ] + [bytes(range(256))]
    texts += [
        bytes(rng.choices(b"ab\0\x08\x0e \t\n\v\f\r", k=rng.randrange(8)))
        for _ in range(2_000)
    ]
    for text, words in zip(texts, split_words(texts), strict=True):
        assert [words.phrase(i, i + 1) for i in range(len(words))] == text.split()
        assert words.phrase(0, len(words)) == b" ".join(text.split())


def test_word_hash_covers_every_byte_and_ignores_adjacent_words():
    words = [
        b"a" * i + b"b" + b"a" * (size - i)
        for size in range(40)
        for i in range(size + 1)
    ]
    hashes = Words.of(words).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert hashes == [Words.of([word]).hashes().item() for word in words]


@pytest.mark.parametrize("window", [1, 3, 13])
@pytest.mark.parametrize("colliding", [False, True])
def test_window_ids_match_window_contents_despite_hash_collisions(
    monkeypatch, window, colliding
):
    if colliding:
        monkeypatch.setattr(
            Words, "hashes", lambda words: np.zeros(len(words), np.uint64)
        )
    words = random.Random(1).choices([b"a", b"ab", b"b" * 20], [8, 1, 1], k=3_000)
    ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    window_ids = _assign_window_ids(window, Words.of(words)).tolist()
    assert (
        len(set(zip(window_ids, ngrams, strict=True)))
        == len(set(window_ids))
        == len(set(ngrams))
    )
