"""Score texts for toxicity with a classifier that does not react to whom a text mentions."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import ship_package
from riverbed.sources.tables import read_table

#: Words that name groups of people. A word may be swapped for any other of its own line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"), ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"), ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"), ("old", "young"), ("deaf", "blind", "disabled"),
)

#: For each term the others of its line, in the order that follows it.
OTHER_TERMS = {term: line[place + 1:] + line[:place] for line in IDENTITY_TERMS for place, term in enumerate(line)}

WORD = re.compile(r"[^\W\d_]+")

#: Labelled documents that training uses at most: those with the smallest hashes of their ids.
SAMPLE_DOCUMENTS = 20_000

#: Least log-likelihood ratio between a label and a word that gets a weight. Chance alone gives one word in 200,000 as much.
LEAST_EVIDENCE = 21.0

#: Weight of the penalty on score changes under a swap, and of that on large word weights.
SWAP_PENALTY, SIZE_PENALTY = 10.0, 1e-4


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def swapped(words: set[str], turn: int) -> set[str]:
    """The words with each identity term replaced by another of its line, and different terms by different ones."""
    return {OTHER_TERMS[word][turn % len(OTHER_TERMS[word])] if word in OTHER_TERMS else word for word in words}


@dataclass(frozen=True)
class Classifier:
    """Weights of single words and a base; a score is the logistic function of their sum."""
    base: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        total = self.base + math.fsum(self.weights[w] for w in words_of(text).intersection(self.weights))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


class Marks:
    """Which words of a vocabulary each text has, held as pairs so that room grows with the words in the texts only."""

    def __init__(self, texts: list[set[str]], place: dict[str, int]):
        found = [[place[w] for w in sorted(words) if w in place] for words in texts]
        self.text = np.repeat(np.arange(len(texts)), [len(places) for places in found])
        self.word = np.array([p for places in found for p in places], np.int64)
        self.texts, self.words = len(texts), len(place)

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        """The sum of its words' weights for each text."""
        return np.bincount(self.text, weights[self.word], self.texts)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """The sum of its texts' values for each word."""
        return np.bincount(self.word, values[self.text], self.words)


def fit(texts: list[set[str]], toxic: np.ndarray, vocabulary: list[str], steps: int = 400,
        swap_penalty: float = SWAP_PENALTY) -> Classifier:
    """Fit word weights to labelled word sets.

    The loss is the mean logistic loss, both labels weighing alike, plus ``swap_penalty`` times the
    mean square of how much the weighted sum changes when identity terms are swapped. Without both
    labels the score is the share of toxic texts, kept off 0 and 1.
    """
    if not len(toxic) or toxic.min() == toxic.max():
        share = (float(toxic.sum()) + 0.1) / (len(toxic) + 1)
        return Classifier(math.log(share / (1 - share)), {})
    named = [i for i, words in enumerate(texts) if any(t in words for line in IDENTITY_TERMS for t in line)]
    others = [swapped(texts[i], i) for i in named]
    vocabulary = sorted(set(vocabulary).intersection(set().union(*texts, *others)))
    place = {w: i for i, w in enumerate(vocabulary)}
    data, before, after = Marks(texts, place), Marks([texts[i] for i in named], place), Marks(others, place)
    share = toxic.mean()
    importance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    weights, base = np.zeros(len(vocabulary)), 0.0
    speed, spread = np.zeros((2, len(vocabulary) + 1))
    for step in range(1, steps + 1):
        error = importance * (1 / (1 + np.exp(-(data.per_text(weights) + base))) - toxic)
        slope = data.per_word(error) + SIZE_PENALTY * weights
        if named:
            change = before.per_text(weights) - after.per_text(weights)
            slope += swap_penalty * 2 / len(named) * (before.per_word(change) - after.per_word(change))
        slope = np.append(slope, error.sum())
        speed, spread = 0.9 * speed + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        move = 0.05 * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, base = weights - move[:-1], base - move[-1]
    return Classifier(float(base), {w: float(x) for w, x in zip(vocabulary, weights) if x})


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Classifier:
    """Fit a classifier to ``labels.toxic`` (0 or 1) of documents that are not held out.

    At most ``sample`` labelled documents are used. Every word of theirs with enough evidence about
    the label gets a weight, and so do identity terms; only these words reach the driver.
    """
    ship_package(documents.sparkSession)
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def split(frames):
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "words": [sorted(words_of(t)) for t in frame["text"]]})

    # at most ``sample`` rows of two numbers
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
             .mapInPandas(split, "toxic int, words array<string>"))
    texts = texts.checkpoint()
    rows, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    identity = [t for line in IDENTITY_TERMS for t in line]

    def fit_of(part, whole) -> Column:
        """Log-likelihood of ``part`` toxic texts among ``whole``, at their own share."""
        part, whole = F.lit(part) if isinstance(part, int) else part, F.lit(whole) if isinstance(whole, int) else whole
        term = lambda n: F.when(n > 0, n * F.log(n / whole)).otherwise(0.0)
        return term(part) + term(whole - part)

    evidence = 2 * (fit_of(F.col("toxic"), F.col("documents")) + fit_of(toxic - F.col("toxic"), rows - F.col("documents"))
                    - fit_of(toxic, rows))
    kept = (texts.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count("*").alias("documents"), F.sum("toxic").alias("toxic")).where(evidence >= LEAST_EVIDENCE)
            .select("word"))
    vocabulary = {*identity, *(r.word for r in kept.collect())}

    def weigh(frames):
        for frame in frames:
            yield frame.assign(words=[[w for w in words if w in vocabulary] for words in frame["words"]])

    sampled = texts.mapInPandas(weigh, texts.schema).collect()
    return fit([set(r.words) for r in sampled], np.array([r.toxic for r in sampled], float), sorted(vocabulary))


def score_documents(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score`` (0 to 1) of the whole text to every row, in place of a column of that name.

    Null and empty texts get the base score.
    """
    spark = documents.sparkSession
    ship_package(spark)
    score = F.pandas_udf(lambda texts: pd.Series([classifier.score(t) for t in texts], dtype="float64"), "double")
    return documents.withColumn("score", score(F.col("text")))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    kept = documents.select(F.struct(*columns).alias("document"), "text")
    return score_documents(kept, train(documents, labels)).where(F.col("score") < threshold).select("document.*")


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels``."""
    documents = read_table(spark, tables_dir, "documents")
    classifier = train(documents, read_table(spark, tables_dir, "labels"))
    return score_documents(documents.select("doc_id", "text"), classifier).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
