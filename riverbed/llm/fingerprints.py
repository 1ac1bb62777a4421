"""Document fingerprints from terms of middling frequency (I-Match with randomised lexicons)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.ordering import running_total
from riverbed.session import checkpoint_dir
from riverbed.sources.tables import read_table

#: Share of different texts that a lexicon term occurs in: an inverse document frequency of 3.0 to 6.2.
LEAST_SHARE, MOST_SHARE = 0.002, 0.05

#: Two texts are compared by their lexicon terms if both have this share of their terms there, else by all their terms.
LEAST_KNOWN = 0.125

TERM_BREAK = r"[\s\p{Punct}]+"

#: Terms are first counted in this many slots; only terms of full enough slots are counted singly.
COUNT_SLOTS = 1 << 20

#: Lexicon terms are dealt into this many subsets by their low 4 bits. Each of the levels after the
#: first takes one in eight of the terms before it.
SUBSETS, LEVELS = 16, 4

#: Spark's hash of an array without elements: its seed.
NO_TERMS = 42


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), TERM_BREAK))


def band_lexicon(texts: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """Hashes (``term``) of the terms that occur in ``least_share`` to ``most_share`` of all different texts.

    Copies of a text count once, so that they do not make its terms look common. A text with d distinct terms adds at most d to all counts, so the lexicon has at most (mean
    d) / ``least_share`` terms, however many documents there are. Rare terms, which are most of a
    vocabulary, never reach the shuffle: a first pass counts documents per hash slot, and only
    terms in slots that reach the least count are counted one by one.
    """
    checkpoint_dir(texts.sparkSession)
    hashed = texts.select(F.xxhash64("text").alias("hash"), "text")
    documents = hashed.select("hash").distinct().count()
    term = (hashed.dropDuplicates(["hash"]).select(F.explode(_terms(F.col("text"))).alias("word")).where("word <> ''")
            .select(F.xxhash64("word").alias("term")))
    slot = F.col("term").bitwiseAND(F.lit(COUNT_SLOTS - 1)).cast("int")
    full_slots = term.groupBy(slot.alias("slot")).count().where(F.col("count") >= least_share * documents).select("slot")
    # at most COUNT_SLOTS integers: 4 MB
    return (term.join(F.broadcast(full_slots), slot == F.col("slot"), "left_semi")
            .groupBy("term").count()
            .where(F.col("count").between(least_share * documents, most_share * documents))
            .select("term").checkpoint())


def subset_hashes(terms: Column) -> Column:
    """Hash the sorted terms that fall into each randomised lexicon subset.

    ``terms`` are hashes of terms. Each level deals fewer terms into as many subsets: long texts,
    whose large subsets change with any edit, still share the small ones.
    """
    def subset(held: Column):
        return lambda number: F.hash(F.filter(held, lambda t: t.bitwiseAND(F.lit(SUBSETS - 1)) == number))

    def levels(held: Column, level: int) -> Column:
        own = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), subset(held))
        if level == LEVELS:
            return own
        bits = F.lit(7 << (1 + 3 * level))
        fewer = F.filter(held, lambda t: t.bitwiseAND(bits) == 0)
        return F.concat(own, _once(fewer, lambda kept: levels(kept, level + 1)))

    return _once(F.sort_array(F.array_distinct(terms)), lambda ordered: levels(ordered, 1))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _equal_share(one: Column, other: Column) -> Column:
    """Share of equal subset hashes, 0 to 1, at the sparsest level where four subsets or more have terms."""
    result = F.lit(0.0)
    for level in range(LEVELS):
        pairs = F.arrays_zip(F.slice(one, level * SUBSETS + 1, SUBSETS).alias("a"),
                             F.slice(other, level * SUBSETS + 1, SUBSETS).alias("b"))
        filled = F.size(F.filter(pairs, lambda p: (p["a"] != NO_TERMS) | (p["b"] != NO_TERMS)))
        equal = F.size(F.filter(pairs, lambda p: (p["a"] != NO_TERMS) & (p["a"] == p["b"])))
        share = equal / F.greatest(filled, F.lit(1))
        result = share if level == 0 else F.when(filled >= 4, share).otherwise(result)
    return result


def likeness(one: Column, other: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1, by lexicon terms where both have them and else by all terms."""
    known = one["band"].isNotNull() & other["band"].isNotNull()
    # hashes are chosen before they are compared, so that one comparison serves both kinds
    pick = lambda print_: F.when(known, print_["band"]).otherwise(print_["whole"])
    return _once(F.struct(pick(one).alias("one"), pick(other).alias("other")), lambda pair: _equal_share(pair["one"], pair["other"]))


def fingerprint_texts(texts: DataFrame, key: str, names: list[str], lexicon: DataFrame, *keep: Column) -> DataFrame:
    """``key``, the columns to ``keep``, and a fingerprint for each text column in ``names``.

    Rows that share a key must hold equal texts. A fingerprint has subset hashes of the text's
    lexicon terms (``band``) and of all its terms (``whole``). ``band`` is null where less than
    ``LEAST_KNOWN`` of the terms are in the lexicon: near copies that fill much of a table make their
    own terms common, and a few texts have no terms of middling frequency. Equal texts have equal
    fingerprints. A text without terms (also an empty one) is taken as a single term.
    """
    terms = (texts.select(key, F.posexplode(F.array(*names)).alias("which", "text"))
             .select(key, "which", F.explode(_terms(F.col("text"))).alias("word"))
             .select(key, "which", F.xxhash64("word").alias("term"))
             # bounded by the least document share, see band_lexicon
             .join(F.broadcast(lexicon), "term"))
    # sets, because rows may repeat
    bags = terms.groupBy(key).agg(*[F.collect_set(F.when(F.col("which") == i, F.col("term"))).alias(f"_bag{i}")
                                    for i in range(len(names))])

    def fingerprint(i: int, name: str) -> Column:
        words = F.filter(_terms(F.col(name)), lambda word: word != "")
        every = F.transform(words, lambda word: F.xxhash64(word))

        def of_terms(found: Column) -> Column:
            known = F.size(f"_bag{i}") >= F.greatest(F.lit(1), LEAST_KNOWN * F.size(found))
            whole = F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(F.lower(name))))
            return F.struct(F.when(known, subset_hashes(F.col(f"_bag{i}"))).alias("band"), subset_hashes(whole).alias("whole"))

        return _once(every, of_terms).alias(name)

    kept = texts.select(key, *keep, *names)
    return kept.join(bags, key, "left").select(*[c for c in kept.columns if c not in names],
                                               *[fingerprint(i, n) for i, n in enumerate(names)])


def edit_likeness(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and tell how alike they are.

    In the copy the last quarter of the code points is replaced by the first as many of the next
    document (by ascending ``doc_id``; the first follows the last). ``near_edited`` compares a text
    with its copy, ``near_next`` with the next document. A null text counts as empty and a null id
    comes first. Texts that share an id follow each other in a fixed order; rows that repeat exactly
    take one place in that order, and each of them is returned.
    """
    text = F.coalesce("text", F.lit(""))
    # the same two columns wherever whole texts are joined, so that they are shuffled once
    keyed = documents.select(F.struct("doc_id", F.xxhash64(text).alias("hash")).alias("key"), text.alias("text"))
    lengths = keyed.groupBy("key").agg(F.first(F.char_length("text")).alias("n_chars"))
    ranked = running_total(lengths, [], ["key"], 1, "rank").checkpoint()
    places = max(ranked.count(), 1)
    before = ranked.select(F.pmod(F.col("rank") + 1, F.lit(places)).alias("rank"), F.col("key").alias("before"),
                           F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"))
    heads = (keyed.join(ranked.join(before, "rank").select("key", "before", "quarter"), "key")
             .select(F.col("before").alias("key"), F.struct(F.col("key").alias("next_key"), F.expr("left(text, quarter)").alias("head")).alias("next"))
             .groupBy("key").agg(F.first("next").alias("next")))
    n_chars = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 4).cast("int")), F.col("next.head"))
    both = keyed.join(heads, "key").select("key", "next.next_key", "text", edited.alias("edited"))
    known = fingerprint_texts(
        both, "key", ["text", "edited"], band_lexicon(documents.select(text.alias("text"))), F.col("next_key"),
        n_chars.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256")).checkpoint()
    other = known.groupBy(F.col("key").alias("next_key")).agg(F.first("text").alias("next_text"))
    written = {n: F.array_join(F.concat(F.coalesce(F.col(n)["band"], F.array()), F.col(n)["whole"]).cast("array<string>"), ".")
               for n in ("text", "edited")}
    return known.join(other, "next_key").select(
        F.col("key.doc_id").alias("doc_id"), "n_chars", "edited_sha256",
        written["text"].alias("fingerprint"), written["edited"].alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next_text")).alias("near_next"))


def document_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every row of ``documents`` and of its edited copy."""
    return edit_likeness(read_table(spark, tables_dir, "documents"))
