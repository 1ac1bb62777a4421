"""Near-duplicate documents by a chosen-path set similarity join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components
from riverbed.llm.groups import map_groups
from riverbed.session import checkpoint_dir, ship_package
from riverbed.sources.tables import read_table

SHINGLE_WORDS = 5

#: Minwise tokens kept of each set.
SKETCH = 64

#: Independent trees. A pair at the threshold meets in a leaf of one tree with probability 0.87 when
#: leaves lie at the first level and 0.64 at the fourth, so twelve trees miss fewer than 1 in 100,000.
TREES = 12

#: A node is compared exhaustively once it has at most so many documents and shingles.
NODE_DOCUMENTS, NODE_SHINGLES = 2000, 4_000_000

#: Nodes that are still larger at this level are compared in pairs of blocks.
MAX_LEVEL = 12

#: Estimates from sketches may fall short of the threshold by this much (over four standard errors).
SLACK = 0.2

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_PLACES = _mixed(np.arange(1, SHINGLE_WORDS + 1)) | np.uint64(1)
_FACTORS = _mixed(np.arange(100, 100 + SKETCH)) | np.uint64(1)


class _WordHashes(dict):
    """Hash of each word; emptied when it holds 300,000."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


_HASHES = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; the whole sequence if there are fewer words.

    Words are runs of characters other than space and the controls tab to carriage return, with A-Z
    in lower case. Null and blank texts have no shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        total += hashes[place:len(words) - width + 1 + place] * _PLACES[place]
    return np.unique(_mixed(total + np.uint64(width)))


def sketch(items: np.ndarray) -> np.ndarray:
    """The minwise token of a set under each of ``SKETCH`` orders."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(items), 4096):
        least = np.minimum(least, (items[None, start:start + 4096] * _FACTORS[:, None]).min(axis=1))
    return _mixed(least)


def _children(nodes: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and child nodes: each node picks one minwise token, or two with the chance that
    keeps a pair at the threshold together in one child on average."""
    draws = _mixed(nodes.astype(np.uint64) + _ODD)
    first = draws % np.uint64(SKETCH)
    second = (first + np.uint64(1) + (draws >> np.uint64(8)) % np.uint64(SKETCH - 1)) % np.uint64(SKETCH)
    twice = np.flatnonzero((draws >> np.uint64(32)) / 2.0**32 < 1 / similarity - 1)
    rows = np.concatenate([np.arange(len(nodes)), twice])
    picks = np.concatenate([first, second[twice]]).astype(np.int64)
    return rows, _mixed(_mixed(nodes[rows].astype(np.uint64)) + sketches[rows, picks] + picks.astype(np.uint64)).view(np.int64)


def _profile(similarity: float):
    roots = _mixed(np.arange(TREES) + 1000)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            out = []
            for text in frame["text"]:
                items = shingles(text)
                tokens = sketch(items)
                nodes = _children(roots, np.broadcast_to(tokens, (TREES, SKETCH)), similarity)[1]
                out.append((len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(),
                            (tokens & np.uint64(0xFFFF)).astype(np.uint16).tobytes(), nodes))
            yield pd.DataFrame({"id": frame["id"], **dict(zip(("n", "content", "sketch", "nodes"), zip(*out)))})
        _HASHES.clear()  # the worker lives on for other work

    return run


def _clusters(similarity: float):
    """Within a node, number the documents that sketches join, directly or through others."""
    def run(group):
        ids, at = np.unique(group["id"], return_index=True)
        if len(ids) < 2:
            return None
        tokens = np.frombuffer(b"".join(group["sketch"][at]), np.uint16).reshape(-1, SKETCH)
        equal = np.zeros((len(ids), len(ids)), np.uint8)
        for column in tokens.T:
            equal += column[:, None] == column[None, :]
        labels = _joined_labels(equal >= SKETCH * (similarity - SLACK))
        order = np.argsort(labels, kind="stable")
        cuts = np.flatnonzero(np.diff(labels[order])) + 1
        members = [ids[part] for part in np.split(order, cuts) if len(part) > 1]
        if not members:
            return None
        names = [int.from_bytes(hashlib.blake2b(np.sort(m).tobytes(), digest_size=8).digest(), "little", signed=True)
                 for m in members]
        return {"cluster": np.repeat(np.array(names, np.int64), [len(m) for m in members]), "id": np.concatenate(members)}

    return run


def _joined_labels(linked: np.ndarray) -> np.ndarray:
    """Smallest row number that each row reaches in a matrix of links."""
    labels = np.full(len(linked), -1)
    for start in range(len(linked)):
        if labels[start] >= 0:
            continue
        labels[start], front = start, np.array([start])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (labels < 0))
            labels[front] = start
    return labels


def _links(percent: int):
    """Within a cluster, compare the full sets and link each document to the first it reaches."""
    def run(group):
        sets = [shingles(t) for t in group["text"]]
        sizes = np.array([len(s) for s in sets])
        items, counts = np.unique(np.concatenate(sets), return_counts=True)
        shared = items[counts > 1]
        common = np.zeros((len(sets), len(sets)), np.float32)  # counts up to 16 million are exact
        places = [np.searchsorted(shared, s[np.isin(s, shared, assume_unique=True)]) for s in sets]
        width = max(64, 4_000_000 // len(sets))
        for start in range(0, len(shared), width):
            marks = np.zeros((len(sets), min(width, len(shared) - start)), np.float32)
            for row, place in enumerate(places):
                low, high = np.searchsorted(place, (start, start + width))
                marks[row, place[low:high] - start] = 1
            common += marks @ marks.T
        # common / union >= percent / 100, in whole numbers and a row at a time
        labels = _joined_labels(np.stack([(100 + percent) * row.astype(np.int64) >= percent * (size + sizes)
                                          for row, size in zip(common, sizes)]))
        linked = labels != np.arange(len(sets))
        if not linked.any():
            return None
        return {"a": group["id"][linked], "b": group["id"][labels[linked]]}

    return run


def _leaves(profiles: DataFrame, similarity: float) -> DataFrame:
    """``node, id, sketch`` of all nodes that are small enough to compare.

    Nodes with one document are dropped level by level. Larger ones than ``NODE_DOCUMENTS`` branch
    on. What is still larger at ``MAX_LEVEL`` is cut into blocks, and each pair of blocks becomes a
    node of its own, so no pair is left out.
    """
    def branch(frames):
        for frame in frames:
            tokens = np.frombuffer(b"".join(frame["sketch"]), np.uint16).reshape(-1, SKETCH).astype(np.uint64)
            rows, nodes = _children(frame["node"].to_numpy(), tokens, similarity)
            yield frame.iloc[rows].assign(node=nodes)

    tokens = profiles.select("id", "sketch")
    rows = profiles.select("id", "n", F.explode("nodes").alias("node"))
    done = []
    for level in range(1, MAX_LEVEL + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("documents"), F.sum("n").alias("shingles")).where("documents > 1")
        met = rows.join(sizes, "node").withColumn(
            "small", (F.col("documents") <= NODE_DOCUMENTS) & ((F.col("shingles") <= NODE_SHINGLES) | (F.col("documents") <= 4)))
        met = met.checkpoint()
        done.append(met.where("small").select("node", "id"))
        large = met.where("not small")
        if large.isEmpty():
            break
        if level == MAX_LEVEL:
            blocks = F.ceil(F.greatest(F.col("documents") / (NODE_DOCUMENTS // 2), F.col("shingles") / (NODE_SHINGLES // 2)))
            own = F.pmod(F.xxhash64("id"), blocks)
            done.append(large.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                        .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id"))
        else:
            rows = (large.select("node", "id", "n").join(tokens, "id").select("id", "n", "node", "sketch")
                    .mapInPandas(branch, "id long, n int, node long, sketch binary").select("id", "n", "node"))
    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.union(more)
    return leaves.join(tokens, "id")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links. Texts without words have no links. Rows that share an id count as one document with
    several texts; a null id keeps a null ``component_id`` and counts as the smallest.

    Documents with equal sets are collapsed first. The rest descend ``TREES`` trees: each node
    branches on minwise tokens, so similar sets tend to stay together, until a node is small enough
    to compare all its sketches. What sketches join is confirmed on the full sets, once per distinct
    set of documents, and each document is linked to the first that it reaches there, so the links
    grow with the documents and not with their pairs.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    similarity = percent / 100
    no_id = F.lit(-(1 << 63))
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("id"), "text")
    profiles = texts.mapInPandas(_profile(similarity), "id long, n int, content binary, sketch binary, nodes array<long>").checkpoint()
    members = profiles.select("id", "n", "content")
    first = (profiles.where("n > 0").groupBy("content")
             .agg(F.min(F.struct("id", "n", "sketch", "nodes")).alias("first")).select("content", "first.*").checkpoint())
    clusters = map_groups(_leaves(first, similarity), "node", _clusters(similarity), "cluster long, id long").distinct().checkpoint()
    wanted = clusters.select("id").distinct()
    compared = clusters.join(texts.join(wanted, "id", "left_semi"), "id").select("cluster", "id", "text")
    near = map_groups(compared, "cluster", _links(percent), "a long, b long")
    copies = members.where("n > 0").join(first.select("content", F.col("id").alias("first")), "content")
    # equal sets are joined through their class; only an id with several texts needs links between classes
    several = (copies.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("last")).where("a <> last")
               .join(copies, "id").where("a <> first").select("a", F.col("first").alias("b")))
    found = connected_components(near.union(several))
    by_class = first.select("content", "id").join(found, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    named = lambda c: F.when(c != no_id, c)
    return (members.join(by_class, "content", "left").withColumn("component", component)
            .select(named(F.col("id")).alias("doc_id"), F.col("n").cast("long").alias("n_shingles"),
                    named(F.col("component")).alias("component_id"), (F.col("id") == F.col("component")).alias("kept")))


def near_duplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates in ``documents`` at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 85)
