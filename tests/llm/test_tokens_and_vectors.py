"""Tokens against a library and a plain loop, neighbours against all pairs, and tool calls."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm.nearest import nearest
from riverbed.llm.piece_counts import PieceCounter, count_pieces
from riverbed.llm.tool_calls import fault, link_tool_calls
from riverbed.llm.word_split import parse_spec, tokenizer_spec
from riverbed.sources.tables import read_table

#: Characters that tokenizers treat in special ways.
ODD = ["a", "B", "the", " ", "\t", "\n", "\x1c", "\x85", "\xa0", "Σ", "İ", "ß", "é", "'s", "'T", "1", "²", "!", "<|endoftext|>",
       "<|", "中", "😀", "​", "\x00", "ǅ"]


def greedy(word, first, later):
    count, pieces = 0, first
    while word:
        length = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not length:
            return 1
        word, count, pieces = word[length:], count + 1, later
    return count


def test_piece_counts_equal_greedy_cutting(spark):
    rnd = random.Random(2)
    pieces = lambda: {"".join(rnd.choices("abc", k=rnd.randint(1, 5))) for _ in range(rnd.randint(1, 12))}
    for _ in range(90):
        first, later = pieces(), pieces()
        counter = PieceCounter(first, later)
        for _ in range(60):
            word = "".join(rnd.choices("abc", k=rnd.randint(0, 14)))
            assert counter.count(word) == greedy(word, first, later), (word, first, later)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "the the")], "doc_id long, text string")
    assert [tuple(r) for r in count_pieces(odd, tokenizer_spec(spark)).orderBy("doc_id").collect()] == [(1, 0, 0), (2, 0, 0), (3, 2, 2)]


def test_piece_counts_tell_ends_of_words_from_the_rest(spark, mid_dir):
    vocabulary = parse_spec(tokenizer_spec(spark))["model"]["vocab"]
    ends = {t.removesuffix("</w>")[::-1] for t in vocabulary if t.endswith("</w>")}
    rest = {t[::-1] for t in vocabulary if not t.endswith("</w>")}
    texts = read_table(spark, mid_dir, "documents").where(F.col("text").rlike("^[a-z ]+$")).limit(300).select("doc_id", "text")
    # words beyond any piece's length and a text of many words
    long = spark.createDataFrame([(-1, "ab" * 20000), (-2, "over and under " * 30000)], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in texts.union(long).collect()}
    words = {w for text in rows.values() for w in text.split()}
    expected = {w: greedy(w[::-1], ends, rest) for w in words if len(w) < 100}
    for r in count_pieces(texts.union(long), tokenizer_spec(spark)).collect():
        own = rows[r.doc_id].split()
        assert r.n_words == len(own)
        assert r.doc_id == -1 or r.n_pieces == sum(expected[w] for w in own)
    assert count_pieces(texts.limit(0), tokenizer_spec(spark)).count() == 0


def test_neighbours_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 8)).astype(np.float32)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (None, [1.0] * 8), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, table.where(F.col("vec_id") % 20 == 0), k=5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    wide = vectors.astype(float)
    for query in range(0, 700, 20):
        scores = (wide * wide[query]).sum(axis=1)
        scores[query] = -np.inf
        assert got[query] == np.lexsort((np.arange(700), -scores))[:5].tolist()
    assert len(got) == 35 and nearest(table.limit(0), table.limit(0)).count() == 0


def test_schema_faults():
    schema = {"type": "object", "required": ["n"], "additionalProperties": False,
              "properties": {"n": {"type": "integer", "minimum": 1}, "tags": {"type": "array", "items": {"type": "string"}}}}
    assert fault({"n": 1, "tags": ["a"]}, schema) is None
    assert fault({"n": True}, schema) and fault({"n": 0}, schema) and fault({}, schema) and fault({"n": 1, "x": 1}, schema)
    assert fault({"n": 1, "tags": ["a", 2]}, schema) == "arguments.tags[1] is not of type string"


def test_tool_calls_follow_what_they_wait_for(spark):
    # made-up calls: "c" waits for "b", which comes later; "x" and "y" wait for each other
    calls = spark.createDataFrame([
        (1, 1, "c", "find", '{"q": "é"}', ["b"]), (1, 3, "b", "find", '{"q": 1}', None), (1, 3, "b", "find", '{"q": 1}', None),
        (1, 5, "a", "none", "{", None), (2, 1, "x", "find", '{"q":"1"}', ["y"]), (2, 3, "y", "find", '{"q":"1"}', ["x"]),
        (2, 4, "c", "find", '{"q":"2"}', ["gone"])], "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "c", 2, "r1"), (1, "b", 4, "r2"), (1, "lost", 9, "r3"), (2, "x", 2, ""), (2, "y", 2, "")],
                                    "conv_id long, call_id string, turn long, content string")
    tools = {"find": {"type": "object", "properties": {"q": {"type": "string"}}}}
    rows = link_tool_calls(calls, results, tools).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.position, r.call_id, r.problem) for r in rows] == [
        (1, 0, "b", "arguments.q is not of type string"), (1, 1, "a", "arguments are not JSON"), (1, 2, "c", None), (1, 3, "lost", "no call"),
        (2, 0, "c", "no result"), (2, 1, "x", "waits for itself"), (2, 2, "y", "waits for itself")]
    assert rows[2].message == '{"arguments":{"q":"é"},"id":"c","name":"find","result":"r1"}' and rows[0].n_calls == 2
    assert all(json.loads(r.message)["id"] == r.call_id for r in rows)
