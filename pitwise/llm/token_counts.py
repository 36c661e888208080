"""Counts tokens by merging the symbols of many words at once in numpy arrays.

The distinct words of a batch lie end to end in one array of symbols.  In each
round every word merges all places of its lowest-ranked pair, as byte-pair
encoding asks for, in the same few array operations; what is left when no word
has a pair to merge are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import batches, cut_at_spaces, part_text

#: How byte-level tokenizers cut a text into words before they merge symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the tokenizer's vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeTable:
    """The merges of a byte-level tokenizer file, for arrays of symbols."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        self.of_byte = np.array([vocab[letter] for letter in byte_letters()], np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.special = [token["content"] for token in spec["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; a very large number if it never merges."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], _NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        tokens = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), tokens)
        # the rank of each symbol with the next one of its word
        ranks = np.full(len(symbols), _NO_RANK)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            tokens[word[starts[lowest == _NO_RANK]]] = sizes[lowest == _NO_RANK]
            lowest = np.repeat(lowest, sizes)
            unfinished = lowest != _NO_RANK
            symbols, word, ranks, lowest = symbols[unfinished], word[unfinished], ranks[unfinished], lowest[unfinished]
            merge = np.flatnonzero(ranks == lowest)
            if not len(merge):
                break
            # of overlapping places, as in aaa, the first, third, ... merge
            run = np.flatnonzero(np.diff(merge, prepend=-2) != 1)
            merge = merge[(np.arange(len(merge)) - np.repeat(run, np.diff(run, append=len(merge)))) % 2 == 0]
            symbols[merge] = self.merged[ranks[merge]]
            keep = np.ones(len(symbols), bool)
            keep[merge + 1] = False
            ranks[merge] = ranks[merge + 1]
            at = (np.cumsum(keep) - 1)[merge]
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            # only pairs beside a merged symbol have changed
            changed = np.union1d(at, at[at > 0] - 1)
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return tokens


class TokenCounter:
    """Token counts of texts, remembering those of each part between spaces.

    ``most_words`` bounds the memory.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000):
        self.table = MergeTable(tokenizer_json)
        self.words = regex.compile(WORD_PATTERN)
        special = "|".join(map(regex.escape, self.table.special))
        self.special = regex.compile(special) if special else None
        self.most_words = most_words
        self.known: dict[str, int] = {}

    def _count(self, parts: list[str]) -> list[int]:
        """Tokens of each part: its special tokens and those of its words."""
        fixed, words, owner = np.zeros(len(parts), np.int64), [], []
        for k, part in enumerate(parts):
            pieces = [part]
            if self.special and self.special.search(part):
                pieces = self.special.split(part)
                fixed[k] = len(pieces) - 1
            for piece in pieces:
                found = self.words.findall(piece)
                words += found
                owner += [k] * len(found)
        names, where = {}, []
        for word in words:
            where.append(names.setdefault(word, len(names)))
        tokens = self.table.count([name.encode() for name in names])
        return (fixed + np.bincount(owner, tokens[where], len(parts)).astype(np.int64)).tolist() if words else fixed.tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if len(self.known) > self.most_words:
            self.known.clear()
        parts = list(map(cut_at_spaces, texts))
        new = list({part for cut in parts if cut for part in cut} - self.known.keys())
        self.known.update(zip(new, self._count(list(map(part_text, new)))))
        whole = iter(self._count([text for text, cut in zip(texts, parts) if cut is None]))
        return [next(whole) if cut is None else sum(map(self.known.__getitem__, cut)) for cut in parts]


@lru_cache(maxsize=1)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that its words stay known."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, as the tokenizer's library counts them.

    ``tokenizer_file`` is a byte-level byte-pair encoding in the JSON format of
    the ``tokenizers`` library.  No begin or end token is counted; special tokens
    written out in a text count as one.  Null texts count as empty; rows that
    repeat an id each get a row; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(spec.value)
        for batch in batches(rows):
            tokens = counter.count(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
