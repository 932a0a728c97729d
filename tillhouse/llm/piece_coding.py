"""SentencePiece encoding and decoding for BPE models, matching the library's output exactly.

BPE produces the unique token sequence in which all adjacent tokens are compatible: encoding the pair
in isolation yields the same two tokens. The encoder searches for that sequence instead of
replaying the merges. An Aho-Corasick automaton finds the longest token at each position. The search
tries it, then its shorter prefixes, and backtracks when none is compatible with the previous token.
A bitset records failed positions so that they are never revisited, which keeps the runtime linear.

Encoding and decoding are both narrow transformations and require no shuffle.
"""

import re
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tillhouse.llm.documents import utf8_bytes, with_struct_fields
from tillhouse.llm.execution import WorkerLocal, prepare_session
from tillhouse.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from tillhouse.llm.tokens import ID_BYTES, WordCache, pack_ids

SPACE_MARK = "▁"
_NO_MERGE = float("-inf")
_PAIR_CACHE_SIZE = 400_000
_INVALID_BYTES_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    df: DataFrame,
    model: PieceModel,
    text: str = "text",
    output: str = "token_ids",
    mark_ends: bool = True,
) -> DataFrame:
    """Add an ``output`` column of little-endian uint32 token ids, wrapped in BOS and EOS ids if ``mark_ends`` is set.

    Null is treated as empty text, which has no content tokens. Rows are encoded independently, without truncation.
    """
    prepare_session(df.sparkSession)
    encoder = WorkerLocal(partial(Encoder, model, mark_ends))

    @arrow_udf("binary")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.get().encode(texts.to_pylist()), pa.binary())

    # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it for each reference to the column.
    return df.withColumn(output, encode_pieces.asNondeterministic()(utf8_bytes(text)))


def decode(
    df: DataFrame, model: PieceModel, token_ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Add an ``output`` column with the decoded text. Null or empty input decodes to an empty string.

    Control tokens are dropped, each invalid UTF-8 byte becomes U+FFFD, and ids outside the vocabulary raise an error.
    """
    prepare_session(df.sparkSession)
    decoder = WorkerLocal(partial(Decoder, model))

    @arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        return pa.array(decoder.get().decode(ids.to_pylist()), pa.string())

    return df.withColumn(output, decode_pieces(coalesce(token_ids, lit(b""))))


def round_trip(df: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add the ``token_ids`` from :func:`encode` and their ``decoded`` text, using a single Python UDF."""
    prepare_session(df.sparkSession)
    codec = WorkerLocal(lambda: (Encoder(model), Decoder(model)))

    @arrow_udf("token_ids binary, decoded string")
    def recode_pieces(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.get()
        ids = encoder.encode(texts.to_pylist())
        columns = [
            pa.array(ids, pa.binary()),
            pa.array(decoder.decode(ids), pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    return with_struct_fields(
        df, recode_pieces(utf8_bytes(text)), "token_ids", "decoded"
    )


class Encoder:
    """Backtracking BPE encoder. Tokens are represented as strings, with ``SPACE_MARK`` replaced by a plain space."""

    def __init__(self, model: PieceModel, mark_ends: bool = True):
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        vocab = {
            piece.replace(SPACE_MARK, " "): token_id
            for token_id, (piece, kind) in entries
            if kind == NORMAL
        }
        self._prefix = b" " if model.dummy_prefix else b""
        self._scores = {
            token: model.scores[token_id] for token, token_id in vocab.items()
        }
        self._ids = {token: pack_ids([token_id]) for token, token_id in vocab.items()}
        self._byte_ids = {
            int(piece[1:-1], 16): pack_ids([token_id])
            for token_id, (piece, kind) in entries
            if kind == BYTE
        }
        self._spans_words = any(" " in token.lstrip(" ") for token in vocab)
        self._shorter = {
            token: next(
                (
                    token[:size]
                    for size in range(len(token) - 1, 1, -1)
                    if token[:size] in vocab
                ),
                token[0],
            )
            for token in vocab
            if len(token) > 1
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._shorter:
            self._automaton.add_word(token, (token, len(token) - 1))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)
        self._ends = (
            (pack_ids([model.begin_id]), pack_ids([model.end_id]))
            if mark_ends
            else (b"", b"")
        )
        self._words = WordCache(self._encode_word)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode UTF-8 texts as packed ids. Texts are split before each run of spaces, unless tokens can span words."""
        texts = [
            text and self._prefix + text.replace(SPACE_MARK.encode(), b" ")
            for text in texts
        ]
        data = b"".join(texts)
        row_offsets = np.cumsum([0, *map(len, texts)])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[row_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        encoded = self._words.encode(
            words, np.searchsorted(word_offsets, row_offsets).astype(np.int32)
        )
        return [ids.join(self._ends) for ids in encoded.to_pylist()]

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on the concatenated pair yields the same tokens. ``left`` is empty for a word's first token."""
        return _bpe_merge(left + right, self._scores) == (
            [left, right] if left else [right]
        )

    def _encode_word(self, word: str) -> bytes:
        ids = self._ids
        return b"".join(
            [ids.get(token) or self._spell_bytes(token) for token in self._search(word)]
        )

    def _spell_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _search(self, word: str) -> list[str]:
        longest_matches = [*word, ""]
        for match_end, (token, end_offset) in self._automaton.iter(word):
            longest_matches[match_end - end_offset] = token

        is_compatible = self._compatible
        next_prefix = self._shorter
        size = len(word)
        failed_positions = bytearray(size // 8 + 1)
        tokens, pos, token = [""], 0, longest_matches[0]
        while pos < size:
            if token is None:
                failed_positions[pos >> 3] |= 1 << (pos & 7)
                previous_token = tokens.pop()
                pos = pos - len(previous_token)
                token = next_prefix.get(previous_token)
            elif not failed_positions[(end := pos + len(token)) >> 3] >> (
                end & 7
            ) & 1 and is_compatible(tokens[-1], token):
                tokens.append(token)
                pos, token = end, longest_matches[end]
            else:
                token = next_prefix.get(token)
        return tokens[1:]


def _bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    """Apply BPE merges to a short text, merging the highest-scoring pair first and the leftmost on a tie."""
    tokens = list(text)
    pair_scores = [
        scores.get(left + right, _NO_MERGE) for left, right in zip(tokens, tokens[1:])
    ]
    while (best_score := max(pair_scores, default=_NO_MERGE)) > _NO_MERGE:
        pos = pair_scores.index(best_score)
        tokens[pos] += tokens.pop(pos + 1)
        del pair_scores[pos]
        if pos:
            pair_scores[pos - 1] = scores.get(tokens[pos - 1] + tokens[pos], _NO_MERGE)
        if pos < len(pair_scores):
            pair_scores[pos] = scores.get(tokens[pos] + tokens[pos + 1], _NO_MERGE)
    return tokens


class Decoder:
    def __init__(self, model: PieceModel):
        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return {CONTROL: b"", UNKNOWN: model.unknown_surface}.get(
                kind, piece.replace(SPACE_MARK, " ").encode()
            )

        self._model = model
        self._surfaces = pa.array(
            map(decode_piece, model.pieces, model.kinds), pa.binary()
        )
        self._is_control = np.array(model.kinds) == CONTROL

    def decode(self, packed_ids: list[bytes]) -> list[str]:
        ids = np.frombuffer(b"".join(packed_ids), "<u4")
        row_offsets = np.cumsum([0, *map(len, packed_ids)]) // ID_BYTES
        # Also split at control tokens, because bytes on either side must not combine into one character.
        segment_offsets = np.union1d(row_offsets, np.flatnonzero(self._is_control[ids]))
        segments = pa.ListArray.from_arrays(
            segment_offsets.astype(np.int32), self._surfaces.take(ids)
        )
        texts = [
            _decode_utf8(segment)
            for segment in pc.binary_join(segments, b"").to_pylist()
        ]
        first_segments = np.searchsorted(segment_offsets, row_offsets)
        return [
            "".join(texts[first_segments[row] : first_segments[row + 1]])[
                self._prefix_length(ids[row_offsets[row] : row_offsets[row + 1]]) :
            ]
            for row in range(len(packed_ids))
        ]

    def _prefix_length(self, ids: np.ndarray) -> int:
        first_piece = next(
            (
                self._model.pieces[token_id]
                for token_id in ids
                if not self._is_control[token_id]
            ),
            "",
        )
        return int(self._model.dummy_prefix and first_piece.startswith(SPACE_MARK))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTES_PATTERN.sub("�", data.decode(errors="surrogateescape"))
