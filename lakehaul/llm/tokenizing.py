"""Compute token ids and sentence boundaries for full texts using a ``tokenizers`` tokenizer file."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakehaul.llm.arrays import lengths_to_offsets, concat_ranges
from lakehaul.llm.texts import Texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Punctuation that never appears in a contraction or at the end of a special token.
_PUNCTUATION = '.,;:!?"()*#$%&'
_PLAIN_WORD_REGEX = f"^[A-Za-zÀ-ÖØ-öø-ÿ]*[{_PUNCTUATION}]*$"
_PLAIN_PART_REGEX = f"^([a-zß-öø-ÿ]+|[{_PUNCTUATION}]+)$"
# Byte-level vocabularies map unprintable bytes to consecutive code points starting at U+0100.
_UNPRINTABLE = [
    value for value in range(256) if value == ord(" ") or not chr(value).isprintable()
]
_BYTE_TO_CODE_POINT = {value: 256 + index for index, value in enumerate(_UNPRINTABLE)}

_SENTENCE_TERMINATORS = b".!?"
_SENTENCE_END_REGEX = re.compile(r"[.!?](?=\s)|\S(?=[^\S\n]*\n)", re.ASCII)
_MAX_CACHE_BYTES = 6 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the public tokenizer directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class SentenceTokenizer:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The file is read at construction and its contents are serialised with this object. If the tokenizer
    handles words independently, each distinct word is encoded only once, which is several times faster.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        config = json.loads(self._definition)
        self._goes_by_word = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": _WORD_NORMALISERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, texts: pa.Array, cache: dict | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and the token offsets at which its sentences or lines end.

        Encoded words are stored in ``cache``, up to a few megabytes, for reuse in later calls.
        """
        if self._goes_by_word:
            return self._by_word(Texts.of(texts), {} if cache is None else cache)
        return map(self._whole, texts.to_pylist())

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        sentence_ends = [match.end() for match in _SENTENCE_END_REGEX.finditer(text)]
        token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
        return np.array(encoding.ids, np.uint32), np.searchsorted(
            token_starts, sentence_ends
        )

    def _by_word(
        self, texts: Texts, cache: dict
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = texts.words()
        encoded = texts.spell(words).dictionary_encode()
        word_indices = encoded.indices.to_numpy()
        ids, offsets = self._word_ids(encoded.dictionary.cast(pa.large_string()), cache)
        token_counts = np.diff(offsets)

        ends_sentence = np.isin(texts.data[words.ends - 1], list(_SENTENCE_TERMINATORS))
        newlines = np.flatnonzero(texts.data == ord("\n"))
        words_before = np.searchsorted(words.starts, newlines)
        ends_sentence[
            words_before[words_before > words.offsets[texts.rows_at(newlines)]] - 1
        ] = True
        for first, stop in pairwise(words.offsets.tolist()):
            text_token_counts = token_counts.take(word_indices[first:stop])
            text_token_ids = ids[
                concat_ranges(offsets.take(word_indices[first:stop]), text_token_counts)
            ]
            yield text_token_ids, text_token_counts.cumsum()[ends_sentence[first:stop]]

    def _word_ids(self, words: pa.Array, cache: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offset into them.

        Plain words are split into lowercased letters and trailing punctuation, which leaves far
        fewer distinct strings to encode.
        """
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_REGEX)
        prefixes = Texts.of(
            pc.if_else(
                is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
            )
        )
        full_words = Texts.of(words)
        suffixes = full_words.cut(
            full_words.offsets[:-1] + prefixes.lengths, full_words.offsets[1:]
        )
        empty = pa.array([], pa.large_binary())
        cached_parts = cache.get("parts", empty)
        cached_ids = cache.get("ids", empty)
        parts = pa.concat_arrays(
            [cached_parts, prefixes.arrow(), suffixes.arrow()]
        ).dictionary_encode()
        part_ids = pa.concat_arrays(
            [cached_ids, self._part_ids(parts.dictionary[len(cached_parts) :])]
        )
        if cached_parts.nbytes < _MAX_CACHE_BYTES:
            cache.update(parts=parts.dictionary, ids=part_ids)

        encoded = Texts.of(part_ids)
        part_indices = (
            parts.indices[len(cached_parts) :].to_numpy().reshape(2, -1).T.ravel()
        )
        token_counts = encoded.lengths[part_indices] // 4
        ids = encoded.data.view(np.uint32)[
            concat_ranges(encoded.offsets[part_indices] // 4, token_counts)
        ]
        return ids, lengths_to_offsets(token_counts)[::2].copy()

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of each word part as packed 32-bit integers."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode

        def encode_part(part: bytes, is_plain: bool) -> bytes:
            if not is_plain:
                return array(
                    "I", encode(part.decode(), add_special_tokens=False).ids
                ).tobytes()
            # Plain parts are already normalised and pre-tokenised, so call the model directly.
            byte_level_text = (
                part.decode()
                if part.isascii()
                else part.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            return array(
                "I", [token.id for token in tokenize(byte_level_text)]
            ).tobytes()

        plain_mask = np.asarray(
            pc.match_substring_regex(parts.cast(pa.large_string()), _PLAIN_PART_REGEX)
        )
        return pa.array(
            map(encode_part, np.asarray(parts), plain_mask), pa.large_binary()
        )
