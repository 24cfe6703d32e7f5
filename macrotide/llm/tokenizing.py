"""Encode batches of text as token ids using a ``tokenizers`` definition file."""

import functools
import os
import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from macrotide.llm.batches import Words

CACHE_BYTES = 64 * 2**20

# Synthetic text used to detect whether a tokenizer is sensitive to whitespace, case and trailing punctuation.
PROBE_TEXT = (
    "  One two\tThree.\n\nFOUR,  5 6\r\nit 's IT'S so?! x-Ray; \x0b\u0301e\x0c! "
)

TRAILING_PUNCTUATION = string.punctuation

# Latin, Greek and Cyrillic are stable across Unicode versions. Excludes dotted I: lowercasing adds a combining mark.
STABLE_LETTER = r"[a-z\x{C0}-\x{12F}\x{131}-\x{4FF}]"

# Hangul jamo are the first letters that compose with each other under Unicode normalization.
FIRST_COMPOSING_LETTER = 0x1100


class CharNormalizationTable(dict):
    """A ``str.translate`` table mapping each letter to its normalized, pre-tokenized form inside a word.

    Entries are populated lazily from the tokenizer. Any character that is not a letter, could compose with its
    neighbour or would be split off maps to a space, which flags the word as needing the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        self[code_point] = " "
        if (
            self._splitter is not None
            and code_point < FIRST_COMPOSING_LETTER
            and chr(code_point).isalpha()
        ):
            padded = f"a{chr(code_point)}a"
            normalized = (
                padded
                if self._normalizer is None
                else self._normalizer.normalize_str(padded)
            )
            pieces = self._splitter.pre_tokenize_str(normalized)
            if len(pieces) == 1 and (match := re.fullmatch("a(.+)a", pieces[0][0])):
                self[code_point] = match[1]
        return self[code_point]


class TextEncoder:
    """Encodes whole texts, without truncation, padding or added special tokens.

    If a tokenizer discards whitespace and never merges across it, a text's ids are the concatenated ids of its
    words. With ``by_word``, each distinct word is therefore encoded once and cached, up to ``CACHE_BYTES``. If the
    tokenizer also ignores case and splits off trailing punctuation, those variants of a word share a cache entry.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known_words, self._known_ids = pa.array(
            [], pa.string()
        ), self._encode_each([])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._model, self._spelling = self._tokenizer.model, CharNormalizationTable(
            self._tokenizer
        )
        self._has_added_words = any(map(str.isalpha, added_tokens))
        probe = " ".join(
            [PROBE_TEXT, *added_tokens, *(f"é{mark}" for mark in TRAILING_PUNCTUATION)]
        )
        if (
            by_word
            and self._ids(probe)
            != self._encode_each(probe.split()).flatten().to_pylist()
        ):
            raise ValueError(
                "blanks matter to this tokenizer, so it cannot be applied word by word"
            )
        self._simplifies = self._ids(probe) == self._ids(
            " ".join(_normalize_words(pa.array(probe.split())).to_pylist())
        )

    def id_limit(self) -> int:
        """Return the maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts.cast(pa.string()))
        pieces = Words.of(
            _normalize_words(words.distinct) if self._simplifies else words.distinct
        )
        return _expand_token_ids(
            words, _expand_token_ids(pieces, self._ids_of_words(pieces.distinct))
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        while self._known_words.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        input_indices = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        new_ids = pa.array(
            map(self._ids_of_word, new_words.to_numpy(zero_copy_only=False)),
            self._known_ids.type,
        )
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode one word. Plain alphabetic words go directly to the model, skipping most of the pipeline's cost."""
        normalized = word.translate(self._spelling)
        if " " in normalized or self._has_added_words:
            return self._ids(word)
        return [token.id for token in self._model.tokenize(normalized)]

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array(map(self._ids, texts), pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@functools.lru_cache(maxsize=1)
def worker_encoder(job: str, definition: str, by_word: bool) -> TextEncoder:
    """Return the encoder shared by the tasks of one ``job`` in a Python worker. It is single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition, by_word)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z in alphabetic words and insert a space before their trailing punctuation."""
    stripped = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stripped)
    lowered = pc.if_else(is_alpha, pc.ascii_lower(words), words)
    has_punctuation = pc.and_(
        is_alpha, pc.not_equal(pc.binary_length(stripped), pc.binary_length(words))
    )
    separated = pc.replace_substring_regex(
        lowered.filter(has_punctuation), f"({STABLE_LETTER})([[:punct:]])", r"\1 \2"
    )
    return pc.replace_with_mask(lowered, has_punctuation, separated)


def _expand_token_ids(words: Words, ids: pa.ListArray) -> pa.ListArray:
    """Build each text's token ids from the ids of the distinct words."""
    offsets = np.cumulative_sum(
        words.total(ids.value_lengths().to_numpy()), include_initial=True
    )
    return pa.ListArray.from_arrays(offsets, ids.take(words.codes).flatten())
