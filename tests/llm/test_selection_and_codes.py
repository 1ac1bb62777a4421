"""Importance resampling, URL rules and vector codes against plain loops over the same rows."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from riverbed.llm import importance, url_filter, vector_codes
from tests.llm.test_documents import frame, made_texts
from tests.oracle import assert_same


def runs_of(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def ranked_by_loop(documents, target, percent, least_words, seed):
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    pool, wanted = np.zeros(10_000), np.zeros(10_000)
    for texts, counts in (([t for _, t in documents], pool), (target, wanted)):
        for text in texts:
            for run in runs_of(text)[1]:
                counts[bucket(run)] += 1
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (pool.sum() + 10_000) / ((pool[b] + 1) * (wanted.sum() + 10_000))))
    rows = []
    for doc_id, text in documents:
        words, runs = runs_of(text)
        weight = sum(gain(bucket(r)) for r in runs)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


def test_importance_equals_a_plain_loop(spark):
    odd = [(900, None), (901, ""), (902, "\n--\n"), (903, "É é ÀB a1b2 中文 x\x7fy " * 20), (None, "same words " * 30), (904, "same words " * 30)]
    documents, target = made_texts(count=120) + odd, ["same words again", None, "", made_texts()[0][1], "中文 x y"]
    got = importance.rank_by_likeness(frame(spark, documents), frame(spark, enumerate(target)), percent=20, seed=7)
    assert sorted(map(tuple, got.collect()), key=repr) == ranked_by_loop(documents, target, 20, 20, 7)


def test_importance_searches_long_texts_in_blocks(monkeypatch):
    text = " ".join(random.Random(5).choices(["ab", "c", "déf", "x" * 70], k=400))
    whole = [(o.tolist(), b.tolist(), n) for o, b, n in importance.word_runs([text.encode(), b"", b"ab c"])]
    monkeypatch.setattr(importance, "BATCH_BYTES", 50)
    pieces = list(importance.word_runs([text.encode(), b"", b"ab c"]))
    for length in (1, 2, 3):
        joined = [(o, b) for owners, buckets, n in pieces if n == length for o, b in zip(owners.tolist(), buckets.tolist())]
        assert joined == list(zip(*whole[length - 1][:2]))
    assert [len(batch) for _, batch in importance.batches([b"a" * 40, b"b" * 40, b"", b"c" * 90])] == [1, 2, 1]


def test_resampled_rows_keep_their_columns(spark):
    rows = [(i, f"word{i} " * 25, i, "x") for i in range(40)] + [(3, "word3 " * 25, 3, "again"), (None, "word8 " * 25, 0, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank long, drawn_id string")
    target = frame(spark, [(1, "word3 " * 300 + "word8 " * 300)])
    drawn = importance.resample(documents, target, percent=10)
    assert drawn.columns == documents.columns
    assert sorted(map(repr, ((r.doc_id, r.drawn_id) for r in drawn.collect()))) == ["(3, 'again')", "(3, 'x')", "(8, 'x')", "(None, None)"]
    assert importance.resample(documents.limit(0), target).count() == 0 and importance.resample(documents, target.limit(0), percent=10).count() >= 4


def rule_by_loop(rules, host, path):
    fits = [(len(h + p), len(h), v == "block", v, h + p) for v, h, p in rules
            if (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[3:] if fits else None


def test_trie_finds_the_longest_rule():
    rnd = random.Random(1)
    host = lambda: ".".join(rnd.choices(["a", "b", "com", "co"], k=rnd.randint(0, 3)))
    path = lambda: "".join(rnd.choices(["/", "/x", "/xy/", "z", "//"], k=rnd.randint(0, 3)))
    for _ in range(300):
        rules = [(rnd.choice(["allow", "block"]), host(), path()) for _ in range(rnd.randint(0, 12))]
        trie = url_filter.RuleTrie(rules)
        for _ in range(20):
            h, p = host(), path()
            assert trie.match(h, p) == rule_by_loop(rules, h, p), (rules, h, p)
    with pytest.raises(ValueError):
        url_filter.RuleTrie([("maybe", "com", "/")])


def test_url_parts_and_verdicts(spark):
    urls = ["HTTP://WWW.Example.NET/En/", "http://example.net/en/a?b=/de/", "http://xnet/", "http://a.net", "//a.net/", None, "",
            "http://a.org/fr/#://b.net/", "x://y\n.net/a\nb", "http://ÀB.net?q", "http://a.net/" + "deep/" * 3000]
    pages = spark.createDataFrame([(i, u, "kept", "own") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rows = url_filter.judge(pages, url_filter.PAGE_RULES).orderBy("page.page_id").collect()
    assert [(r.host, r.path[:8], r.rule, r.verdict) for r in rows] == [
        ("www.example.net", "/En/", "net/", "block"), ("example.net", "/en/a", "example.net/en/", "allow"), ("xnet", "/", None, "allow"),
        ("a.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.org", "/fr/", "org/fr/", "allow"), ("y\n.net", "/a\nb", "net/", "block"), ("Àb.net", "", None, "allow"),
        ("a.net", "/deep/de", "net/", "block")]
    kept = url_filter.without_blocked(pages, url_filter.PAGE_RULES)
    assert kept.columns == pages.columns and kept.count() == 8 and {r.host for r in kept.collect()} == {"kept"}
    assert url_filter.without_blocked(pages, [], otherwise="block").count() == url_filter.judge(pages.limit(0), []).count() == 0


@pytest.mark.parametrize("tables", ["mid", "odd"])
def test_page_verdicts_equal_their_sql(spark, request, tables):
    folder, con = request.getfixturevalue(f"{tables}_dir"), request.getfixturevalue("con" if tables == "mid" else "odd_con")
    assert_same(url_filter.page_verdict_job(spark, folder), con, url_filter.PAGE_VERDICTS_SQL)


def coded_by_loop(vectors, parts, entries, rounds):
    """Codebooks, and code and error by id, from comparing every part with every entry."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    away = lambda a, b: sum((x - y)**2 for x, y in zip(a, b))
    books = [list(b) for b in zip(*(cut(whole[i]) for i in sorted(whole)[:entries]))]
    assign = lambda v: [min(range(len(b)), key=lambda e: (away(b[e], part), e)) for b, part in zip(books, cut(v))]
    for _ in range(rounds):
        chosen = {i: assign(v) for i, v in whole.items()}
        for p, book in enumerate(books):
            for e in range(len(book)):
                own = [cut(whole[i])[p] for i, numbers in chosen.items() if numbers[p] == e]
                if own:
                    book[e] = [sum(column) // len(own) for column in zip(*own)]
    return books, {i: ("".join(f"{n:02x}" for n in assign(v)), sum(away(b[n], part) for b, n, part in zip(books, assign(v), cut(v))))
                   for i, v in whole.items()}


def test_vector_codes_equal_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(scale=0.4, size=(300, 12)).astype(np.float32))}
    for i in range(40, 60):
        vectors[i] = vectors[0]
    # vectors 1000 to 1003 can't be coded
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, v, "own") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, code string")
    codebooks = vector_codes.fit_codebooks(table, parts=4, entries=10, rounds=3)
    books, expected = coded_by_loop(vectors, 4, 10, 3)
    assert codebooks.tolist() == books
    rows = vector_codes.encode_vectors(table, codebooks).collect()
    assert {r.row.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == 300 and rows[0].row.code == "own"
    near = np.square(np.array([vector_codes.decode_vector(r.code, codebooks) for r in rows]) - np.array([r.row.embedding for r in rows]))
    assert near.sum() < 0.6 * np.square(np.array(list(vectors.values()))).sum()


def test_vectors_of_odd_lengths_and_sizes(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, []), (2, []), (3, [3e38, -3e38]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    codebooks = vector_codes.fit_codebooks(table, parts=2)
    assert codebooks.shape == (2, 5, 2)
    found = {r.row.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(table, codebooks).collect()}
    assert found == {1: ("0000", 0), 2: ("0101", 0), 3: ("0301", 0), None: ("0401", 0)}
    empty = table.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0


def test_embedding_code_job_sums_errors_by_label(spark, odd_dir):
    rows = vector_codes.embedding_codes_job(spark, odd_dir).collect()
    assert rows and len({r.codebooks_sha256 for r in rows}) == 1 and all(len(r.code) == 16 for r in rows)
    assert sum(r.error for r in rows) == sum({r.label_error for r in rows})
