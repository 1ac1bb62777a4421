"""Place rows on shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.ordering import running_total
from riverbed.sources.tables import read_table

#: A tree is a dict from a node's name to its subtree; a leaf is ``(shard number, weight)``.
Tree = dict

RACKS_PER_REGION, SHARDS_PER_RACK = 2, 2


def even_tree(shards: int) -> Tree:
    """Shards of equal weight, two to a rack and two racks to a region."""
    tree: Tree = {}
    for shard in range(shards):
        rack, place = divmod(shard, SHARDS_PER_RACK)
        region, rack = divmod(rack, RACKS_PER_REGION)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[f"shard{place}"] = (shard, 1.0)
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, so that rows move to that shard only."""
    return {**tree, f"region-of-{shard}": {"rack0": {"shard0": (shard, weight)}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node[1]


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard on which ``key`` lies (null keys share one place).

    At each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the key and the
    child's path, and the smallest draw wins, so a child gets rows in proportion to the weight
    below it. A draw depends on nothing but its own child: when weights change, rows move only
    into or out of the subtrees whose weights changed. The expression grows with the number of
    shards, not with the rows.
    """
    draws, below = [], None
    for number, (name, child) in enumerate(sorted(tree.items())):
        weight = _weight(child)
        if weight <= 0:
            continue
        bits = F.xxhash64(key, F.lit(f"{path}/{name}")).bitwiseAND(F.lit((1 << 52) - 1))
        draws.append(F.struct((-F.log((bits + 0.5) / float(1 << 52)) / weight).alias("draw"),
                              F.lit(number).alias("child")))
        inner = shard_of(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(child[0])
        below = (number, inner, below)
    if not draws:
        raise ValueError("the tree has no shard with a positive weight")
    chosen = F.array_min(F.array(*draws))["child"]
    number, result, rest = below
    while rest is not None:
        number, inner, rest = rest
        result = F.when(chosen == number, inner).otherwise(result)
    return result


def place_documents(documents: DataFrame, shards: int) -> DataFrame:
    """One row per document with its shard, its slot there, and its shard once one more is added.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum; a null text counts as
    empty. Slots count from 0 without gaps in each shard, by ``doc_id``. Repeated rows keep a slot
    each. The shard follows from the id alone, so documents with equal ids lie together.
    """
    tree = even_tree(shards)
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree, shards)).cast("int").alias("grown_shard"))
    return (running_total(placed, ["shard"], ["doc_id", "text_crc32", "size"], 1, "slot")
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def document_placement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every row of ``documents`` on one of eight shards."""
    return place_documents(read_table(spark, tables_dir, "documents"), 8)
