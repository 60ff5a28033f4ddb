"""Apply a BPE tokenizer from the `tokenizers` library word by word within a Spark task.

The tokenizer must be case-insensitive, drop whitespace and use an end-of-word suffix. This makes a
word's tokens independent of its context, so each distinct word only needs to be tokenized once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from broadsheet.llm.batches import CachedWordMapper

DEFAULT_FILE = "word_bpe_49k.json"

# Most words are "plain": Latin-1 letters with an optional trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PUNCTUATION = ".,;:!?"
_ONLY_LETTERS = re.compile(f"[{_LETTERS}]+")
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Validate and broadcast a tokenizer file, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`.

    Raises ValueError if the tokenizer is incompatible with `WordTokenizer`.
    """
    file_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    tokenizer_json = file_path.read_text(encoding="utf-8")
    WordTokenizer(tokenizer_json)
    return spark.sparkContext.broadcast(tokenizer_json)


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Apply all BPE merges and return the number of remaining symbols. Mutates `symbols`.

    Candidate pairs are kept in a heap ordered by rank and position, and symbols in a doubly linked
    list. Stale heap entries are skipped when popped, giving O(n log n) time for n symbols.
    """
    count, get_rank = len(symbols), ranks.get
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapq.heapify(heap)
    # The empty string is a sentinel that never merges. It marks removed symbols and both list ends.
    symbols.append("")
    next_index = list(range(1, count + 2))
    prev_index = list(range(-1, count))
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        count -= 1
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heapq.heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heapq.heappush(heap, (rank, left))
    return count


def _map_words_and_punctuation(
    words: pa.Array, mapper: CachedWordMapper
) -> tuple[pa.Array, pa.Array]:
    """Map plain words' lowercased letters and punctuation separately; map other words unsplit."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
    )
    punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
    results = mapper(pa.concat_arrays([stems, punctuation]))
    return results[: len(words)], results[len(words) :]


class WordTokenizer:
    """Token counter and encoder for word arrays. Special tokens inside a word are split out."""

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._definition = tokenizer_json
        self._word_end = getattr(self._library.model, "end_of_word_suffix", None)
        added_tokens = self._library.get_added_tokens_decoder()
        self._special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if not (self._word_end and self._splits_words() and self._has_all_bytes()):
            raise ValueError(
                "Expected caseless byte-level BPE that drops spaces and marks ends."
            )
        self._spelling = {
            ord(letter): "".join(self._pre_tokens(letter)) for letter in _LETTERS
        }

    def counter(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that counts tokens per word (symbols minus merges) without encoding."""
        count_mapper = CachedWordMapper(self._count_word, pa.int32())
        return lambda words: pc.add(*_map_words_and_punctuation(words, count_mapper))

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes each word as packed little-endian uint32 token ids."""
        id_mapper = CachedWordMapper(self._encode_word, pa.large_binary())
        separator = pa.scalar(b"", pa.large_binary())
        return lambda words: pc.binary_join_element_wise(
            *_map_words_and_punctuation(words, id_mapper), separator
        )

    def _count_word(self, word: str) -> int:
        return sum(map(self._count_piece, self._pieces(word)))

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self._encode_piece, self._pieces(word)))

    def _pieces(self, word: str) -> list[str | int]:
        """Split a word into special token ids and byte-level pre-tokens to merge independently."""
        if _ONLY_LETTERS.fullmatch(word):
            return [word.lower() if word.isascii() else word.translate(self._spelling)]
        pieces = []
        for i, part in enumerate(self._special.split(word)):
            pieces += [self._special_ids[part]] if i % 2 else self._pre_tokens(part)
        return pieces

    def _pre_tokens(self, text: str) -> list[str]:
        if normalizer := self._library.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _count_piece(self, piece: str | int) -> int:
        if isinstance(piece, int):
            return 1
        return count_after_merges(
            [*piece[:-1], piece[-1] + self._word_end], self._ranks
        )

    def _encode_piece(self, piece: str | int) -> bytes:
        if isinstance(piece, int):
            return pack("<I", piece)
        ids = [token.id for token in self._model.tokenize(piece)]
        return pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _model(self):
        return self._library.model

    @cached_property
    def _ranks(self) -> dict[tuple[str, str], int]:
        merges = json.loads(self._definition)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return {(left, right): rank for rank, (left, right) in enumerate(pairs)}

    def _splits_words(self) -> bool:
        """Check that case and whitespace are ignored and plain words split only at punctuation."""
        letters = "".join(self._pre_tokens(_LETTERS.lower()))
        probes = (
            (punct, self._pre_tokens(f" \t{_LETTERS}{punct}\r\n"))
            for punct in _PUNCTUATION
        )
        return all(pieces == [letters, punct] for punct, pieces in probes)

    def _has_all_bytes(self) -> bool:
        symbols = (
            byte + suffix
            for byte in ByteLevel.alphabet()
            for suffix in ("", self._word_end)
        )
        return all(self._library.token_to_id(symbol) is not None for symbol in symbols)
