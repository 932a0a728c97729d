import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    make_overlapping_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted
from tillhouse.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tillhouse.llm.tokens import (
    LATIN_LETTERS,
    TextEncoder,
    pack_ids,
    resolve_tokenizer_path,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    parts = [
        *LATIN_LETTERS,
        *" " * 80,
        *".,;:!?'\n\t\x1c\x85\xa0\u0301\u030cΣ7梦" * 4,
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(parts, k=60)) for _ in range(600)),
    ]
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    encoded = [
        ids
        for batch in (texts[:300], texts[300:])
        for ids in encoder.encode(pa.array(batch, pa.binary()))
    ]
    assert encoded == [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_packer_selects_best_fit_and_closes_fullest_bin(open_bins):
    packer, bin_loads = BestFitPacker(100, open_bins), []
    for length in random.Random(open_bins).choices(range(1, 101), k=2_000):
        best_load = max((load for load in bin_loads if load + length <= 100), default=0)
        if best_load or (len(bin_loads) == open_bins and length < 100):
            bin_loads.remove(best_load or max(bin_loads))
        bin_loads += [best_load + length] * (best_load + length < 100)
        assert packer.place(length)[1] == best_load
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(101)


def test_packs_each_token_once_into_dense_contiguous_sequences(spark):
    rows = make_overlapping_documents()
    path = resolve_tokenizer_path("word_bpe_49k.json")
    expected, tokenizer = [], Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 256, start, pack_ids(ids[start : start + 256]))
            for start in range(0, len(ids), 256)
        ]

    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(frame(spark, rows)), path, 1, 256
        ),
        256,
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sum(map(len, sequences.values())) == sum(len(ids) for *_, ids in expected)
    assert max(map(len, sequences.values())) == 4 * 256
    assert sum(len(ids) <= 2 * 256 for ids in sequences.values()) <= 1


def test_parallel_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.randint(1, 60), "kept") for doc_id in range(4_000)]
    rows += [rows[0], (None, None, None, None)]
    pieces_df = frame(spark, rows, "doc_id long, piece int, length long, lane string")
    packed_rows = collect_sorted(pack_pieces(pieces_df, 100, open_bins=64))
    assert packed_rows == collect_sorted(
        pack_pieces(pieces_df.repartition(5), 100, open_bins=64)
    )

    sequence_lengths = defaultdict(int)
    for _, _, length, _, sequence_id, offset in sorted(
        packed_rows[:-1], key=lambda row: row[-1]
    ):
        assert offset == sequence_lengths[sequence_id] <= 100 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 100
