"""Text tokenization using a vocabulary file from the ``tokenizers`` library.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that training
jobs read.
"""

import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
TRAILING_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache:
    """Caches token ids so each distinct word is encoded once. The cache is cleared when full to bound memory use."""

    def __init__(
        self, encode_word: Callable[[str], bytes], capacity_bytes: int = 64 << 20
    ):
        self._encode_word = encode_word
        self._capacity_bytes = capacity_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, words: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
        """Return the concatenated token ids of each text. Consecutive ``offsets`` delimit a text's words."""
        encoded = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._ids_of(words)), b""
        )
        # Arrow would otherwise retain memory from earlier copies of the cache for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return encoded

    def _ids_of(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        # The extra trailing slot absorbs writes for cached words that are not in this batch.
        cache_idx = np.full(len(dict_array.dictionary) + 1, -1)
        cache_idx[
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._words))
        miss_idx = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[miss_idx] = np.arange(len(miss_idx)) + len(self._words)

        misses = dict_array.dictionary.take(miss_idx)
        encoded = [
            self._encode_word(word.decode(errors="replace"))
            for word in misses.to_numpy(zero_copy_only=False)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.binary())])
        ids = self._ids.take(cache_idx[:-1]).take(dict_array.indices)
        if self._words.nbytes + self._ids.nbytes > self._capacity_bytes:
            self._words = self._ids = pa.array([], pa.binary())
        return ids


class TextEncoder:
    """Encodes texts as packed token ids, matching ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops whitespace encodes each word independently, so results are cached per word.
    Words of Latin letters take a fast path directly to the tokenizer's model, using a character map derived
    from its normalizer and pre-tokenizer. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._drops_spaces = self._parts(" a a\ta\na\va\fa\r a ") == ["a"] * 7
        self._marks = "".join(
            char
            for char in TRAILING_PUNCTUATION
            if self._parts(f"a{char}") == ["a", char]
        )
        self._spelling = self._letter_spellings()
        self._is_plain = re.compile(
            f"[{''.join(map(chr, self._spelling))}]+" if self._spelling else "(?!)"
        ).fullmatch
        self._encode_ending = lru_cache(256)(self._encode_whole)
        self._words = WordCache(self._encode_word)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text. ``texts`` must be a binary array without nulls."""
        if not self._drops_spaces:
            return [
                self._encode_whole(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        return self._words.encode(
            words.values.view(pa.binary()), words.offsets
        ).to_pylist()

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str) -> bytes:
        stem = word.rstrip(self._marks)
        if not self._is_plain(stem):
            return self._encode_whole(word)
        tokens = self._model.tokenize(stem.translate(self._spelling))
        return pack_ids([token.id for token in tokens]) + self._encode_ending(
            word[len(stem) :]
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter that never splits a word to its normalized form.

        The map is empty if fast-path words could contain added tokens.
        """
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            set(content) <= {*LATIN_LETTERS, *TRAILING_PUNCTUATION}
            for content in added_tokens
        ):
            return {}
        parts = {ord(letter): self._parts(f"a{letter}a") for letter in LATIN_LETTERS}
        return {
            code: part[0][1:-1]
            for code, part in parts.items()
            if len(part) == 1 and re.fullmatch("a.+a", part[0])
        }

    def _parts(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces that the tokenizer passes to its model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
