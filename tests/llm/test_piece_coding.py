"""Tests that encoding and decoding match the sentencepiece library."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import frame, make_overlapping_documents
from tillhouse.llm.piece_coding import Decoder, Encoder, decode, encode
from tillhouse.llm.piece_model import read_model
from tillhouse.llm.tokens import pack_ids, resolve_tokenizer_path


@pytest.fixture(scope="module")
def model():
    return read_model(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


def test_encoding_matches_sentencepiece_for_concatenated_pieces_spaces_and_unknown_chars(
    model, library
):
    rng = random.Random(0)
    parts = [
        *model.pieces[:6_000],
        *rng.sample(model.pieces, 2_000),
        *[" ", "  ", "\n", "\0", "𝔘", "�", "▁"] * 300,
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(3_000)]
    texts += [
        f"{affix}{char * size}{affix}"
        for size in range(70)
        for char in " -a"
        for affix in ("", "x")
    ]
    texts.append("ab" * 100_000)
    encoded = Encoder(model, mark_ends=False).encode([text.encode() for text in texts])
    assert encoded == [pack_ids(ids) for ids in library.encode(texts)]


def test_decoding_matches_sentencepiece_for_arbitrary_ids(model, library):
    rng = random.Random(1)
    candidate_ids = [*range(400), *[0, 1, 2, library.piece_to_id("▁")] * 30]
    sequences = [rng.choices(candidate_ids, k=rng.randint(1, 6)) for _ in range(5_000)]
    decoded = Decoder(model).decode([b"", *map(pack_ids, sequences)])
    assert decoded == ["", *map(library.decode, sequences)]


def test_encodes_and_decodes_each_dataframe_row(spark, model, library):
    rows = [(*row, "replaced") for row in make_overlapping_documents()]
    encoded_df = encode(
        frame(spark, rows, "doc_id long, text string, token_ids string"), model
    )
    result = decode(encoded_df, model, output="decoded").collect()
    assert len(result) == len(rows)
    for row in result:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.token_ids, row.decoded) == (pack_ids(ids), library.decode(ids))


def test_rejects_model_with_unsupported_normalizer(tmp_path):
    # Append a normalizer spec that trims spaces to a copy of the model.
    modified_path = tmp_path / "altered.model"
    modified_path.write_bytes(
        Path(resolve_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="trims spaces"):
        read_model(str(modified_path))
