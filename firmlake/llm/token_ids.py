"""Encode texts as token IDs using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from firmlake.llm.arrays import items
from firmlake.llm.words import WordCache, split_words

_PROBE_WORDS = (
    "The",
    "it's",
    "'s",
    "12",
    "3.5",
    "...",
    "(x)",
    "é",
    "\u0301a",
    "ΟΔΟΣ",
    "字",
    "the",
)
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
# Exclude the apostrophe, which may be tokenized together with the preceding letters.
_MARKS = string.punctuation.replace("'", "")
_PLAIN_PART = re.compile(f"[{_LATIN_LETTERS}]*+|[{re.escape(_MARKS)}]++")


def vocabulary_path(name: str) -> Path:
    """Return the path of file ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes full texts without special tokens, given the contents of a tokenizer's JSON file.

    If the tokenizer discards whitespace, a text's IDs are the concatenation of its words' IDs, so each distinct word is
    encoded once and cached. Normalization and pre-tokenization dominate encoding time, so plain words (Latin letters
    with optional trailing punctuation) are passed directly to the tokenizer's model. Each fast path is enabled only if
    it matches the full tokenizer's output on a set of probe inputs.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._by_word = self._drops_white_space()
        self._tokenize = self._tokenizer.model.tokenize
        self._use_spellings(self._spell_letters())
        if not self._plain_words_agree():
            self._use_spellings({})

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _drops_white_space(self) -> bool:
        expected_ids = [
            token_id for word in _PROBE_WORDS for token_id in self._ids(word)
        ]
        return all(
            self._ids(sep + sep.join(_PROBE_WORDS) + sep) == expected_ids
            for sep in (*" \t\n\v\f\r", " \n\n ")
        )

    def _spell_letters(self) -> dict[int, str]:
        """Build a translation table from each Latin letter to its normalized, pre-tokenized form inside a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for letter in _LATIN_LETTERS if normalizer and pre_tokenizer else ():
            (normalized, _), *extra_splits = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            if not extra_splits:
                char_map[ord(letter)] = normalized[1:-1]
        return char_map

    def _use_spellings(self, char_map: dict[int, str]) -> None:
        self._spellings = char_map
        self._ignores_case = string.ascii_uppercase.translate(
            char_map
        ) == string.ascii_lowercase.translate(char_map)
        self._cache = WordCache(
            lambda parts: [
                array(self.dtype.char, self._part_ids(p)).tobytes() for p in parts
            ]
        )

    def _plain_words_agree(self) -> bool:
        added_token_words = [
            f"a{token.content}"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        plain_words = [
            f"{letter}n{letter}{suffix}"
            for letter in _LATIN_LETTERS
            for suffix in ("", ".")
        ]
        probe = " ".join(
            [*_PROBE_WORDS, *added_token_words, *plain_words, f"a{_MARKS}"]
        )
        return np.frombuffer(
            self.encode(pa.array([probe]))[0], self.dtype
        ).tolist() == self._ids(probe)

    def _part_ids(self, part: str) -> list[int]:
        if self._spellings and _PLAIN_PART.fullmatch(part):
            return [
                token.id for token in self._tokenize(part.translate(self._spellings))
            ]
        return self._ids(part)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting trailing punctuation from plain words so their variants share cache entries."""
        if not self._spellings:
            return self._cache.encode(words)
        stripped = pc.ascii_rtrim(words, _MARKS)
        is_plain = pc.match_substring_regex(stripped, f"^[{_LATIN_LETTERS}]*$")
        base_words = pc.if_else(
            is_plain,
            pc.ascii_lower(stripped) if self._ignores_case else stripped,
            words,
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), "")
        parts = base_words.dictionary_encode(), suffixes.dictionary_encode()
        return pc.binary_join_element_wise(
            *(self._cache.encode(p.dictionary).take(p.indices) for p in parts), b""
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs as a packed array of ``dtype`` values."""
        if not self._by_word:
            return [
                np.array(self._ids(text), self.dtype).tobytes() for text in items(texts)
            ]
        words = split_words(texts)
        return words.joined(self._encode_words(words.distinct))
