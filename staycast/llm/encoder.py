"""A ``tokenizers`` vocabulary for use inside tasks."""

import os
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staycast.llm.arrays import lengths_to_offsets
from staycast.llm.text import SPACE, binary_array, byte_view

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_BYTES = 64

# Made-up text with the neighbourhoods of words in which tokenizers differ.
_PROBE_TEXT = (
    "It's a  test.\nA\n\n b,\r\n\tc 12 345 ?\n é \u0301x\u00a0 y 漢字 ΟΔΟΣ z of the \n"
)
_PROBE_TEXT += "camelCase ABc été, Да!? (x) y_z a/b\nÉ don't"

# The Latin, Greek and Cyrillic letters.
_LETTERS = [chr(code) for code in range(0x500) if chr(code).isalpha()]

_OTHER, _GAP, _MARK = range(3)
_BYTE_CLASS_TABLE = bytes(
    _GAP if code in b" \n" else _MARK if code in b'!"#$%&)*,./:;?' else _OTHER
    for code in range(256)
)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The offsets between texts, and within them where a word or a run of punctuation certainly ends.

    That is at a space or line feed after a visible character, at a punctuation mark after a Latin letter, and at a
    letter after a single line feed.
    """
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    places = np.flatnonzero(kinds != _OTHER)
    following, last, second_last, third_last = (
        data.take(places - back, mode="clip") for back in (-1, 1, 2, 3)
    )
    # In UTF-8, white space beyond ASCII begins with C2, E1, E2 or E3. C3 begins accented letters and two signs.
    after_visible = (
        (last > SPACE)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    after_letter = _is_ascii_letter(last) | (second_last == 0xC3) & (last != 0x97) & (
        last != 0xB7
    )
    ends = np.where(kinds[places] == _GAP, after_visible, after_letter)
    is_bound = np.zeros(len(data) + 2, bool)
    is_bound[places[ends]] = is_bound[offsets] = True
    is_bound[
        places[ends & (data[places] == ord("\n")) & _is_ascii_letter(following)] + 1
    ] = True
    return np.flatnonzero(is_bound)


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))


@dataclass
class Encoder:
    """Gives the library's ids for whole texts, without added tokens, truncation or padding.

    Most tokenizers never merge across the end of a word. For those, the library encodes each different word once and
    a worker remembers the ids, which is many times faster. A tokenizer that fails a trial of this gets whole texts.
    """

    definition: str

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Encoder":
        """Read a ``.json`` vocabulary, by default from ``$TOKENIZER_DIR``. Executors do not need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            )
        )

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def special_strings(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def encodes_words_apart(self) -> bool:
        probe = _PROBE_TEXT + "".join(
            f"a {special} b{special}\n" for special in self.special_strings
        )
        data, offsets = byte_view(pa.array([probe]))
        words = binary_array(data, _find_word_boundaries(data, offsets)).cast(
            pa.large_string()
        )
        return (
            bool(self._spelling)
            and b"".join(self._encode_new(words).to_pylist())
            == self._ask_library([probe])[0]
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """What the normaliser and pre-tokenizer turn a leading space into, and each letter that stays in its word."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        spelling = {}
        for before, character in (
            [("", " "), *product("a", _LETTERS)] if pre_tokenizer is not None else ()
        ):
            word = f"{before}{character}a"
            parts = pre_tokenizer.pre_tokenize_str(
                word if normalizer is None else normalizer.normalize_str(word)
            )
            if len(parts) == 1:
                spelling[ord(character)] = parts[0][0][len(before) : -1]
        return spelling

    @cached_property
    def _memory(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        ids_of_distinct, codes, first = self._encode_words(texts)
        return (
            np.diff(
                lengths_to_offsets(pc.binary_length(ids_of_distinct).to_numpy()[codes])[
                    first
                ]
            )
            // 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets between the texts."""
        ids_of_distinct, codes, first = self._encode_words(texts)
        data, offsets = byte_view(ids_of_distinct.take(codes))
        return data.view(np.uint32), offsets[first] // 4

    def _encode_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The packed ids of each different word, every word's index among them, and word offsets between texts."""
        data, offsets = byte_view(texts)
        bounds = (
            _find_word_boundaries(data, offsets)
            if self.encodes_words_apart
            else np.unique(offsets)
        )
        words = pc.dictionary_encode(binary_array(data, bounds))
        distinct = words.dictionary.cast(pa.large_string())
        memory = self._memory
        # The spare last element takes the remembered words that are not wanted now.
        row_of_word = np.full(len(distinct) + 1, -1)
        row_of_word[pc.index_in(memory["word"], distinct).fill_null(-1).to_numpy()] = (
            np.arange(len(memory))
        )
        unseen = np.flatnonzero(row_of_word[:-1] < 0)
        row_of_word[unseen], new = len(memory) + np.arange(len(unseen)), distinct.take(
            unseen
        )
        ids = (
            self._encode_new(new)
            if self.encodes_words_apart
            else self._ask_library(new.to_pylist())
        )
        known = pa.concat_batches(
            [memory, pa.record_batch([new, ids], schema=memory.schema)]
        )
        if len(memory) < _WORD_CACHE_SIZE:
            self._memory = known.filter(
                pc.less_equal(pc.binary_length(known["word"]), _MAX_CACHED_WORD_BYTES)
            )
        return (
            known["ids"].take(row_of_word[:-1]),
            words.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Packed ids. A word of letters alone is one pre-token, and goes straight to the library's model."""
        letters = "".join(map(chr, self._spelling)).strip()
        is_plain = pc.match_substring_regex(words, f"^ ?[{letters}]+$").to_numpy(
            zero_copy_only=False
        )
        tokenize = self.tokenizer.model.tokenize
        spelling = self._spelling
        ids = []
        offsets = [0]
        for word in words.filter(is_plain).to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word.translate(spelling))]
            offsets.append(len(ids))
        others = pa.array(
            self._ask_library(words.filter(~is_plain).to_pylist()), pa.large_binary()
        )
        packed = pa.concat_arrays(
            [others, binary_array(np.array(ids, np.uint32), np.array(offsets))]
        )
        return packed.take(
            np.where(is_plain, len(others) + np.cumsum(is_plain), np.cumsum(~is_plain))
            - 1
        )

    def _ask_library(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]
