"""Tests for the anchors and IDs that recompression assigns to windows. All text is synthetic."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import random_text
from tillhouse.llm.arrays import find_run_starts
from tillhouse.llm.passages import WindowConfig, _partition_anchors
from tillhouse.llm.recompression import _assign_window_ids, interior_names
from tillhouse.llm.shards import _match_shards


def test_anchors_are_mostly_shared_by_adjacent_windows_only():
    anchors = interior_names(13, random_text(random.Random(0), 20_000).encode().split())
    num_runs = len(find_run_starts(anchors))
    assert len(anchors) == 20_000 - 12 and num_runs < 0.4 * len(anchors)
    assert len(set(anchors.tolist())) > 0.95 * num_runs


def test_anchoring_and_matching_do_not_retain_python_objects_per_word():
    text = random_text(random.Random(1), 50_000).encode()
    allocated_blocks = []

    def track_allocations(func):
        def wrapper(words):
            allocated_blocks.append(sys.getallocatedblocks())
            return func(13, words)

        return wrapper

    def run_workload():
        texts = pa.record_batch({"row_key": [1], "text": [text]})
        locations = {
            "bucket": [1, 2, 3],
            "doc_id": [1] * 3,
            "row_key": [1] * 3,
            "start": [0] * 3,
        }
        passages = {
            "count": [1, 50_000 - 12, 1],
            "passage": [b"a " * 12 + b"a", text, b"b " * 12 + b"b"],
        }
        list(
            _partition_anchors(
                WindowConfig(13, True), track_allocations(interior_names), 4, [texts]
            )
        )
        list(
            _match_shards(
                WindowConfig(13, True),
                track_allocations(_assign_window_ids),
                1 << 17,
                [pa.record_batch(locations | passages)],
            )
        )

    run_workload()  # Warm up, since the first call also imports modules.
    allocated_blocks[:] = [sys.getallocatedblocks()]
    run_workload()
    assert (
        len(allocated_blocks) > 2
        and max(allocated_blocks) - allocated_blocks[0] < 5_000
    )


@pytest.mark.parametrize("window", [1, 2, 13, 60])
@pytest.mark.parametrize("vocabulary", [2, 500])
def test_anchors_in_long_text_match_anchors_of_isolated_windows(window, vocabulary):
    words = [
        b"%d" % word_id
        for word_id in random.Random(2).choices(range(vocabulary), k=400)
    ]
    words[200:200] = [b"ha"] * 70
    expected = [
        interior_names(window, words[start : start + window]).item()
        for start in range(len(words) - window + 1)
    ]
    assert interior_names(window, words).tolist() == expected
