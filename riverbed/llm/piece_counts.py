"""Count greedy word pieces in linear time, without building them."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riverbed.llm.word_split import WORD_END, WordSplitter, parse_spec, tokenizer_spec
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

KNOWN_CHUNKS = 500_000


class PieceCounter:
    """Number of pieces when each word is cut into its longest known prefix again and again.

    ``first`` are the pieces that a word may start with and ``later`` those that may follow; each
    kind has a trie. Where a letter does not continue the current node, the node's failure link
    leads to what is left after its longest pieces are taken off, which is always in the trie of
    later pieces, and ``popped`` says how many those are. A word with a part that no piece covers
    counts as one piece.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        whole = [False, False]
        for root, pieces in enumerate((first, later)):
            for piece in pieces:
                node = root
                for letter in piece:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                        whole.append(False)
                    node = self.next[node][letter]
                whole[node] = node != root
        self.fail = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        waiting = deque([0, 1])
        while waiting:
            parent = waiting.popleft()
            for letter, node in self.next[parent].items():
                waiting.append(node)
                if whole[node]:
                    self.fail[node], self.popped[node] = 1, 1
                    continue
                left, popped = self.fail[parent], self.popped[parent]
                while left >= 0 and letter not in self.next[left]:
                    left, popped = self.fail[left], popped + self.popped[left]
                if left >= 0:
                    self.fail[node], self.popped[node] = self.next[left][letter], popped

    def count(self, word: str) -> int:
        node = pieces = 0
        for letter in word:
            while letter not in self.next[node]:
                if self.fail[node] < 0:
                    return 1
                pieces += self.popped[node]
                node = self.fail[node]
            node = self.next[node][letter]
        while node > 1:
            if self.fail[node] < 0:
                return 1
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces


class ChunkCounts(dict):
    """Words and pieces of each chunk of text, starting afresh beyond ``KNOWN_CHUNKS``.

    The vocabulary marks pieces that end a word, so words and pieces are read from their end.
    """

    def __init__(self, spec: dict):
        super().__init__()
        self.splitter = WordSplitter(spec)
        pieces = [t for t in spec["model"]["vocab"] if t not in self.splitter.special]
        self.counter = PieceCounter([t.removesuffix(WORD_END)[::-1] for t in pieces if t.endswith(WORD_END)],
                                    [t[::-1] for t in pieces if not t.endswith(WORD_END)])

    def __missing__(self, chunk: str) -> complex:
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        words = self.splitter.parts(chunk)
        pieces = sum(1 if w in self.splitter.special else self.counter.count(self.splitter.letters(w)[::-1]) for w in words)
        # both numbers in one, so that a text's counts are one sum
        value = self[chunk] = complex(len(words), pieces)
        return value

    def of(self, text: str | None) -> tuple[int, int]:
        both = sum(map(self.__getitem__, self.splitter.chunks(text)), 0j)
        return int(both.real), int(both.imag)


_COUNTERS: dict[int, ChunkCounts] = {}


def count_pieces(documents: DataFrame, spec: str) -> DataFrame:
    """``doc_id, n_words, n_pieces`` per document, with the vocabulary of a tokenizer file.

    The last piece of a word is the longest that the vocabulary has for ends of words, and each piece
    before it the longest of those for the rest. Null and blank texts count 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(spec)  # one vocabulary file, a few MB

    def run(frames):
        key = hash(shared.value)
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = ChunkCounts(parse_spec(shared.value))
        for frame in frames:
            counts = list(map(_COUNTERS[key].of, frame["text"]))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": [c[0] for c in counts], "n_pieces": [c[1] for c in counts]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_words long, n_pieces long")


def piece_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy word pieces in every row of ``documents``."""
    return count_pieces(read_table(spark, tables_dir, "documents"), tokenizer_spec(spark))
