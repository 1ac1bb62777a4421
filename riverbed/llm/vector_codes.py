"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import ship_package
from riverbed.sources.tables import read_table

#: Components become whole numbers of one 4096th. Beyond ``LARGEST`` they count as that many, so
#: that squared distances fit 64 bits.
SCALE, LARGEST = 4096, 1 << 26

#: Side of a grid cell, and cells that a task remembers for each part.
CELL, MOST_CELLS = 1024, 1 << 15


class PartCodebook:
    """Codebook of one part, which remembers for each grid cell the entries worth comparing.

    A cell is a box ``CELL`` a side. An entry that lies farther from the whole box than another
    entry lies from any of its points is nearest to no point inside. Points are compared with the
    other entries only, exactly. Cells beyond ``MOST_CELLS`` are worked out whenever they occur.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.seen: dict[bytes, np.ndarray] = {}

    def _worth_comparing(self, cells: np.ndarray) -> np.ndarray:
        """One row per cell, one column per entry."""
        low = cells[:, None, :] * CELL
        below, above = low - self.entries, self.entries - (low + CELL - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        greatest = (np.minimum(below, above) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1, keepdims=True)

    def _comparisons(self, cells: np.ndarray) -> np.ndarray:
        keys = [cell.tobytes() for cell in cells]
        fresh = [i for i, key in enumerate(keys) if key not in self.seen]
        found = dict(zip((keys[i] for i in fresh), self._worth_comparing(cells[fresh])))
        result = np.stack([found[key] if key in found else self.seen[key] for key in keys])
        if len(self.seen) < MOST_CELLS:
            self.seen |= found
        return result

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance to it, for each point; ties go to the lower number."""
        cells, cell_of = np.unique(points // CELL, axis=0, return_inverse=True)
        compare = self._comparisons(cells)[cell_of.ravel()]
        number, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for entry, centre in enumerate(self.entries):
            rows = np.flatnonzero(compare[:, entry])
            away = ((points[rows] - centre) ** 2).sum(axis=1)
            closer = away < least[rows]
            rows = rows[closer]
            number[rows], least[rows] = entry, away[closer]
        return number, least


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    scaled = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


def usable(embedding: Column) -> Column:
    """True for vectors that hold neither nulls nor non-finite components."""
    return embedding.isNotNull() & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def padded(embedding: Column, length: int) -> Column:
    return F.concat(embedding, F.array_repeat(F.lit(0.0).cast("float"), F.lit(length) - F.size(embedding)))


def vector_length(vectors: DataFrame, parts: int) -> int:
    """Length of the longest usable vector, raised to a multiple of ``parts`` (at least one component each)."""
    longest = vectors.where(usable(F.col("embedding"))).agg(F.max(F.size("embedding"))).first()[0] or 0
    return max(parts, -(-longest // parts) * parts)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as one array by part, entry and component, learned from all usable rows of ``vectors``.

    Each part starts with that part of the ``entries`` rows with the smallest ``vec_id`` (a null id
    comes last). In every round each vector's parts go to their nearest entries, and an entry moves
    to the mean of its parts, rounded down; one without parts stays. Tasks send sums, never vectors,
    and the driver gets one number per component of the codebooks. With fewer rows than ``entries``
    there are as many entries as rows.
    """
    ship_package(vectors.sparkSession)
    length = vector_length(vectors, parts)
    embedding = F.col("embedding")
    kept = vectors.where(usable(embedding)).select("vec_id", padded(embedding, length).alias("embedding"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toPandas()["embedding"]
    if not len(first):
        return np.zeros((parts, 0, length // parts), np.int64)
    codebooks = whole_numbers(first).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for row in _part_sums(kept.select("embedding"), codebooks).groupBy("place").agg(F.sum("total").alias("total")).collect():
            totals.ravel()[row.place] = row.total
        sums, counts = totals[..., :-1], totals[..., -1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return codebooks


def _part_sums(kept: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Per task, the components and the number of the parts nearest to each entry, summed.

    ``place`` counts through an array by part, entry and component, the number coming last.
    """
    def add(frames):
        books = [PartCodebook(entries) for entries in codebooks]
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for frame in frames:
            if len(frame):
                points = whole_numbers(frame["embedding"]).reshape(len(frame), len(books), -1)
                for part, book in enumerate(books):
                    own = np.insert(points[:, part], codebooks.shape[2], 1, axis=1)
                    np.add.at(totals[part], book.nearest(points[:, part])[0], own)
        held = np.flatnonzero(totals)
        yield pd.DataFrame({"place": held, "total": totals.ravel()[held]})

    return kept.mapInPandas(add, "place int, total long")


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``row, code, error`` of every usable row of ``vectors``; ``row`` holds the row as it came.

    ``code`` has two hexadecimal digits per part, the number of its nearest entry, and ``error`` is
    the squared distance to all of them in whole-number components. Vectors that are null or hold
    a null or non-finite component are left out. Shorter vectors count as if zeros followed;
    components that the codebooks do not reach are refused with an error.
    """
    ship_package(vectors.sparkSession)
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("two hexadecimal digits tell at most 256 entries apart")
    held: list[PartCodebook] = []

    @F.pandas_udf("code string, error long")
    def encode(embedding: pd.Series) -> pd.DataFrame:
        if not held:
            held.extend(map(PartCodebook, codebooks))
        points = whole_numbers(embedding).reshape(len(embedding), parts, width)
        found = [book.nearest(points[:, part]) for part, book in enumerate(held)]
        numbers = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in numbers], "error": sum(error for _, error in found)})

    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns])
    return (vectors.where(usable(F.col("embedding")))
            .select(row.alias("row"), encode(padded(F.col("embedding"), parts * width)).alias("found"))
            .select("row", "found.code", "found.error"))


def decode_vector(code: str, codebooks: np.ndarray) -> list[float]:
    """The vector that a code stands for."""
    numbers = np.frombuffer(bytes.fromhex(code), np.uint8)
    return (codebooks[np.arange(len(codebooks)), numbers].ravel() / SCALE).tolist()


def embedding_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all usable rows of ``embeddings``, with the error of each row and of all rows with its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = encode_vectors(vectors, codebooks).select("row.vec_id", "row.label", "code", "error").checkpoint()
    of_label = coded.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(of_label, F.col("label").eqNullSafe(F.col("its_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
