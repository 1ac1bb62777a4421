"""Operators on documents, against brute-force versions on rows that the tests build."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from riverbed.llm import fingerprints, mixing, placement, secret_scan, toxicity
from riverbed.llm.components import connected_components
from riverbed.llm.near_duplicates import near_duplicates
from riverbed.llm.ordering import running_total
from riverbed.session import scratch_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["s"])[n % len(sources or ["s"])], len(t or "")) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def made_texts(seed=3, count=60):
    """Random words, with edited copies of some texts."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    texts = [[word() for _ in range(rnd.randint(3, 120))] for _ in range(count)]
    for base in texts[:12]:
        for edits in (0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(copy)
    rnd.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def brute_components(texts, percent):
    sets = {}
    for i, text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    names = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if names[a] < names[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    names[b], changed = names[a], True
    return names


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    texts = [*made_texts(), (900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "TWO\twords"), (905, "two  words x")]
    got = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, texts), percent).collect()}
    assert got == brute_components([(i, (t or "").lower()) for i, t in texts], percent)


def test_near_duplicates_of_odd_rows(spark):
    assert near_duplicates(frame(spark, []).limit(0)).count() == 0
    text = "one two three four five six"
    rows = near_duplicates(frame(spark, [(5, text), (5, text), (None, text), (7, text)])).collect()
    assert len(rows) == 4 and {r.component_id for r in rows} == {None} and sum(r.kept for r in rows) == 1


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_running_total_equals_a_loop(spark):
    rows = [(i % 3 or None, i * 7 % 50, i) for i in range(200)]
    got = running_total(spark.createDataFrame(rows, "g int, o int, v int"), ["g"], ["o", "v"], F.col("v"), "before").collect()
    sums = {}
    for r in sorted(got, key=lambda r: (r.o, r.v)):
        assert r.before == sums.get(r.g, 0)
        sums[r.g] = sums.get(r.g, 0) + r.v


def test_fingerprints_follow_edits_and_tie_for_equal_texts(spark):
    texts = [*made_texts(), (900, None), (901, ""), (902, "ü"), (903, "𝄞𝄞𝄞𝄞 x")]
    rows = {r.doc_id: r for r in fingerprints.edit_likeness(frame(spark, texts)).collect()}
    ordered = sorted(texts)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    by_text = {}
    for i, text in texts:
        assert by_text.setdefault(text or "", rows[i].fingerprint) == rows[i].fingerprint
    long_rows = [rows[i] for i, t in texts if len(t or "") > 200]
    mean = lambda name: sum(getattr(r, name) for r in long_rows) / len(long_rows)
    assert mean("near_edited") > mean("near_next") + 0.2


def test_fingerprints_of_few_and_repeated_rows(spark):
    assert fingerprints.edit_likeness(frame(spark, []).limit(0)).count() == 0
    rows = fingerprints.edit_likeness(frame(spark, [(1, "a b"), (1, "a b"), (1, "other"), (None, "z")])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 1), (1, 3), (1, 3), (1, 5)]
    assert len({r.fingerprint for r in rows}) == 3


def test_copies_that_fill_much_of_a_table_keep_comparable_fingerprints(spark):
    rnd = random.Random(11)
    words = ["".join(rnd.choices("abcdefghij", k=3)) for _ in range(900)]
    other = [" ".join(rnd.choices(words, k=150)) for _ in range(120)]
    base = rnd.sample([f"k{w}" for w in sorted(set(words))], 200)

    def edited():
        return " ".join(rnd.choice(words) if rnd.random() < 0.03 else w for w in base)

    for copies in ([" ".join(base)] * 60, [edited() for _ in range(60)]):
        # copies have even ids, so that each is followed by another text
        texts = [(2 * i, t) for i, t in enumerate(copies)] + [(2 * i + 1, t) for i, t in enumerate(other)]
        rows = [r for r in fingerprints.edit_likeness(frame(spark, texts)).collect() if r.doc_id < 120 and r.doc_id % 2 == 0]
        mean = lambda name: sum(getattr(r, name) for r in rows) / len(rows)
        assert mean("near_edited") > 0.4 and mean("near_next") < 0.1
    near = fingerprints.edit_likeness(frame(spark, list(enumerate(copies)) + [(100 + i, t) for i, t in enumerate(other)])).collect()
    assert sum(r.near_next for r in near if r.doc_id < 59) / 59 > 0.5


def test_a_few_rows_have_comparable_fingerprints(spark):
    rnd = random.Random(12)
    texts = [(i, " ".join("".join(rnd.choices("abcdefghij", k=4)) for _ in range(150))) for i in range(5)]
    rows = fingerprints.edit_likeness(frame(spark, texts)).collect()
    assert sum(r.near_edited for r in rows) / 5 > 0.3 and max(r.near_next for r in rows) < 0.1


# made-up credentials
SECRETS = ['password = "abcdefgh1"', "token=secret:abcdefgh1", "Api_Key: 1234567", "AKIA" + "A" * 12, "x" + "0f" * 20, "tokens"]


def test_secrets_are_found_hidden_and_scanned_once(spark):
    documents = frame(spark, [(i, f"é {s} end") for i, s in enumerate(SECRETS)] + [(90, None), (91, f"é {SECRETS[0]} end")])
    ledger = scratch_path(spark, "ledger")
    rows = {r.doc_id: r for r in secret_scan.secret_report(documents, ledger).collect()}
    assert [(rows[i].n_assign, rows[i].n_access, rows[i].n_hex) for i in range(6)] == [
        (1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]
    assert rows[0].spans == "assign:2:23" == rows[91].spans and rows[90].spans == ""
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:2:23").hexdigest()
    assert spark.read.parquet(ledger).count() == 7
    hidden = {r.doc_id: r for r in secret_scan.without_secrets(documents, ledger).collect()}
    assert spark.read.parquet(ledger).count() == 7
    assert hidden[0].text == 'é [secret]" end' and hidden[0].n_chars == 15 and hidden[5].text == "é tokens end" and hidden[90].text is None
    newer = tuple(secret_scan.Rule(r.kind, r.pattern, r.group, r.least, r.any_case, r.hints, 2) if r.kind == "hex" else r
                  for r in secret_scan.RULES)
    again = secret_scan.update_ledger(spark, documents, ledger, newer).where(F.array_contains("rules", "hex@2"))
    assert again.count() == 7 and all(r.rules == ["hex@2"] for r in again.collect())


def test_whole_private_keys_are_hidden(spark):
    # made-up keys: random letters between the usual lines
    rnd = random.Random(9)
    lines = ["".join(rnd.choices("ABCDwxyz0189+/", k=64)) for _ in range(4)] + ["Qx9="]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    forms = ["\n".join([first, *lines, last]), "\\n".join([first, *lines, last]), "\r\n".join([first, *headers, *lines, last]),
             "\\n".join([first, *headers, *lines, last])]
    cut_off = ["\n".join([first, *headers, *lines[:4]]), "\\n".join([first, *lines[:4]])]
    texts = [f'{{"key": "{form}"}} end' for form in forms + cut_off] + [f"{first} is a first line, {forms[0]} end"]
    hidden = secret_scan.without_secrets(frame(spark, list(enumerate(texts))), scratch_path(spark, "ledger")).orderBy("doc_id").collect()
    assert [r.text for r in hidden] == ['{"key": "[secret]"} end'] * 6 + ["[secret] is a first line, [secret] end"]


def test_shards_share_rows_and_growth_moves_rows_to_the_new_one_only(spark):
    documents = frame(spark, [(i, "é" * (i % 5)) for i in range(4000)] + [(None, None), (3, "x")])
    rows = placement.place_documents(documents, 8).collect()
    assert len(rows) == 4002
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    assert {r.size for r in rows} == {1, 3, 5, 7, 9, 2}


def test_heavier_racks_draw_rows_from_everywhere_in_proportion(spark):
    tree = {"a": {"r": {"x": (0, 1.0), "y": (1, 1.0)}}, "b": {"r": {"x": (2, 1.0)}}}
    heavier = {"a": tree["a"], "b": {"r": {"x": (2, 2.0)}}}
    moved = spark.range(4000).select(placement.shard_of(F.col("id"), tree).alias("old"), placement.shard_of(F.col("id"), heavier).alias("new"))
    counts = {(r.old, r.new): r["count"] for r in moved.groupBy("old", "new").count().collect()}
    assert all(new == 2 for old, new in counts if old != new)
    assert 1850 < sum(n for (_, new), n in counts.items() if new == 2) < 2150


def test_mix_meets_targets_without_taking_any_document_too_often(spark):
    rnd = random.Random(5)
    texts = [(i, " ".join(["w"] * rnd.randint(0, 40))) for i in range(900)]
    documents = frame(spark, texts, ["a", "b", "b", "b", "c", "c", None, "d", "d", "d"])
    targets = {r.source: (r.source_size, r.target) for r in
               mixing.source_targets(mixing.document_sizes(documents), (5, 2, 1), 1.5, 2.0).collect()}
    total = sum(size for size, _ in targets.values())
    assert abs(sum(t for _, t in targets.values()) - 1.5 * total) < 1e-6 * total
    assert all(t <= 2 * size + 1e-9 for size, t in targets.values())
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert all(abs(taken[s] - t) <= 41 for s, (_, t) in targets.items())
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2
    assert sorted(mixed.collect(), key=repr) == sorted(mixing.mix_documents(documents).collect(), key=repr)
    assert mixing.mix_documents(documents.limit(0)).count() == 0


def test_classifier_learns_insults_and_ignores_groups(spark):
    rnd = random.Random(7)
    # made-up sentences; in the labels one group is mentioned mostly in toxic texts
    words = [f"w{chr(97 + a)}{chr(97 + b)}" for a in range(8) for b in range(8)]
    texts, labels = [], []
    for i in range(700):
        toxic = rnd.random() < 0.4
        text = rnd.sample(words, 12) + (["nastyword"] if toxic else [])
        if rnd.random() < (0.7 if toxic else 0.1):
            text.append("muslims")
        texts.append((i, " ".join(text)))
        labels.append((i, 1, int(toxic)))
    documents = frame(spark, texts + [(None, None), (9000, "")])
    label_table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    fitted = toxicity.train(documents, label_table)
    score = fitted.score
    assert score("wab nastyword") > 0.5 > score("wab") and abs(score("wab muslims") - score("wab christians")) < 0.05
    kept = toxicity.without_toxic(documents, label_table)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, t in labels if not t} | {None, 9000}
    assert toxicity.train(documents, label_table.limit(0)).score("nastyword") < 0.5
