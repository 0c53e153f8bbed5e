"""Token counts and token ids of whole texts under a byte-level BPE vocabulary.

``count_tokens`` merges byte pairs itself and emits no ids: a heap holds the
adjacent pairs by rank, a linked list the symbols, and the count of a word is its
symbols minus its merges.  Words repeat, so a task keeps the counts of those it
has met, up to a fixed number.  ``encoder`` gives the ids for writing and packing.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Counts a worker keeps, of words as the vocabulary splits them and of stretches between blanks.
KEPT_WORDS, KEPT_STRETCHES = 3 << 18, 1 << 19
_LONG_WORD = 64
_SPACE_RUN = re.compile(r" (?:\s|$)")
_SPACE = re.compile(r" (?=\S)")
#: Characters whose classes are the same in every version of Unicode the two encoders may carry.
_SETTLED = re.compile(r"[\x00-ԯ‐-‧]*")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} holds no byte-level BPE vocabulary")
    return spec


class TokenCounter:
    """Counts the tokens of texts; one instance per Python worker and vocabulary."""

    def __init__(self, path: str):
        spec = _read(path)
        vocab = spec["model"]["vocab"]
        self._symbols = [vocab[letter] for letter in byte_letters()]
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merges[vocab[left] << 20 | vocab[right]] = rank << 20 | vocab[left + right]
        self._words = regex.compile(PATTERN)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._counts: dict[str, int] = {}
        self._known: dict[str, int] = {}

    def merged(self, word: bytes) -> int:
        """Tokens of one word: its bytes minus the merges that apply, lowest rank first."""
        ids = [self._symbols[b] for b in word]
        n = left = len(ids)
        after, before, pairs = list(range(1, n + 1)), list(range(-1, n - 1)), self._merges
        heap = [m << 32 | i for i in range(n - 1) if (m := pairs.get(ids[i] << 20 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            best = heapq.heappop(heap)
            i, merge = best & 0xFFFFFFFF, best >> 32
            j = after[i]
            if ids[i] < 0 or j >= n or pairs.get(ids[i] << 20 | ids[j]) != merge:
                continue  # a neighbour was merged since this pair was queued
            ids[i], ids[j] = merge & 0xFFFFF, -1
            k, h = after[j], before[i]
            after[i] = k
            left -= 1
            if k < n:
                before[k] = i
                if (m := pairs.get(ids[i] << 20 | ids[k])) is not None:
                    heapq.heappush(heap, m << 32 | i)
            if h >= 0 and (m := pairs.get(ids[h] << 20 | ids[i])) is not None:
                heapq.heappush(heap, m << 32 | h)
        return left

    def _piece(self, text: str) -> int:
        counts, total = self._counts, 0
        for word in self._words.findall(text):
            n = counts.get(word)
            if n is None:
                n = self.merged(word.encode())
                if len(word) <= _LONG_WORD:
                    if len(counts) >= KEPT_WORDS:
                        counts.clear()
                    counts[word] = n
            total += n
        return total

    def _plain(self, text: str) -> int:
        # No token crosses a blank that is followed by a visible character.
        first, *rest = _SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        known, total = self._known, self._piece(first)
        for word in rest:
            n = known.get(word)
            if n is None:
                n = self._piece(" " + word)
                if len(word) <= _LONG_WORD:
                    if len(known) >= KEPT_STRETCHES:
                        known.clear()
                    known[word] = n
            total += n
        return total

    def count(self, text: str) -> int:
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        return len(self._special.findall(text)) + sum(self._plain(x) for x in self._special.split(text))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The worker's counter for a vocabulary, with the counts it has gathered."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, by its whole text.

    A NULL or empty text has no bytes and no tokens; rows with a NULL or repeated
    id are counted like any other; other columns are left out.  A special token's
    string inside a text counts as that one token.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary)
        for batch in batches:
            ids, texts = batch.columns
            n = np.fromiter((tokens.count(t.as_py() or "") for t in texts), np.int64, len(texts))
            size = pa.compute.binary_length(texts).cast(pa.int64()).fill_null(0)
            yield pa.RecordBatch.from_arrays([ids, size, pa.array(n), pa.array(n > limit)],
                                             names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, "
                                "n_bytes long, n_tokens long, over_limit boolean")


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, as the vocabulary's own library gives them.

    Texts of settled characters go through the faster of two encoders that share
    the vocabulary; the others, whose letter classes depend on a library's version
    of Unicode, through the vocabulary's own library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = _read(path)
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in added}
    fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
    own = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if _SETTLED.fullmatch(text):
            return fast.encode(text, allowed_special="all")
        return own.encode(text, add_special_tokens=False).ids

    return encode
