"""Tests for merging sorted runs of windows across shards."""

import numpy as np
import pyarrow as pa

from tillhouse.llm import suffix_dedup


def test_many_small_runs_require_few_merges(monkeypatch):
    merge_sizes = []
    original_merge = suffix_dedup._merge_runs
    monkeypatch.setattr(
        suffix_dedup,
        "_merge_runs",
        lambda runs: merge_sizes.append(len(runs)) or original_merge(runs),
    )
    windows = [
        int(value).to_bytes(4, "little")
        for value in np.random.default_rng(0).integers(9_000, size=20_000)
    ]
    ids = [[doc_id] for doc_id in range(len(windows))]
    runs_table = pa.table(
        {"window": [[window] for window in windows]}
        | dict.fromkeys(suffix_dedup._SPAN_COLUMNS, ids)
    )

    first_doc_by_window = {}
    duplicate_ids = [
        doc_id
        for doc_id, window in enumerate(windows)
        if first_doc_by_window.setdefault(window, doc_id) < doc_id
    ]
    assert (
        suffix_dedup._find_duplicate_windows(runs_table)["doc_id"].to_pylist()
        == duplicate_ids
    )
    assert len(merge_sizes) < 20
