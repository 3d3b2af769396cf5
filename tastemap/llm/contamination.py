"""Benchmark decontamination with a distributed positional inverted index.

The index lists where every benchmark word stands in the training texts. For
each window of benchmark words, the list of its rarest word gives possible
places; the lists of the next rarest, shifted by their distance, thin them
out, and those of all its words confirm them. Everything is joins and
aggregates over the written index.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.session import stage_table

WINDOW_WORDS = 10
# Lists that a place must stand in before all words of its window are looked up.
RAREST = 2
# Stands behind the last word of a text, so its position is the text's length; no word can equal it.
END = " "

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``window``, ``item_id``, ``length`` and one row for each ``offset`` and ``word``.

    An item with fewer words is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("words"))
    windows = windows.distinct().withColumn("window", F.monotonically_increasing_id())
    windows = stage_table(windows, "benchmark-windows")
    return windows.select("window", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``(term, doc_id, position)`` of the words in ``vocabulary(word, term)``, written once."""
    placed = docs.select("doc_id", F.posexplode(F.array_append(words(F.col("text")), F.lit(END))).alias("position", "word"))
    return stage_table(placed.join(vocabulary, "word").select("term", "doc_id", "position"), "postings")


def _standing(places: DataFrame, terms: DataFrame, postings: DataFrame, slack: int) -> DataFrame:
    """The places where each of the given words of the window stands within ``slack`` of its offset."""
    probes = places.join(terms, "window").withColumn("position", F.col("start") + F.col("offset"))
    if slack:
        shifts = F.sequence(F.col("position") - slack, F.col("position") + slack)
        probes = probes.withColumn("position", F.explode(shifts))
    found = probes.join(postings, ["doc_id", "term", "position"], "left_semi")
    # One bit for each word, so a word that stands there twice counts once.
    standing = found.groupBy("doc_id", "window", "start").agg(F.bit_or("bit").alias("bits"), F.first("all_bits").alias("all_bits"))
    return standing.where("bits = all_bits").select("doc_id", "window", "start")


def find_windows(postings: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """Where windows occur: ``doc_id``, ``window`` and ``start``.

    With ``slack`` 0 these are exact phrases; otherwise every word may stand up
    to that many words away from its place around the rarest one.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    ranked = windows.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    by_rarity = Window.partitionBy("window").orderBy("n", "term", "offset")
    ranked = ranked.withColumn("rank", F.row_number().over(by_rarity) - 1).select(
        "window", "term", "offset", "rank", F.expr("shiftleft(1L, rank)").alias("bit"),
        F.expr("shiftleft(1L, length) - 1").alias("all_bits"), F.min("n").over(Window.partitionBy("window")).alias("least"),
    )
    ranked = stage_table(ranked.where("least > 0").drop("least"), "ranked-windows")
    rarest = ranked.where(F.col("rank") < RAREST)
    first = rarest.where("rank = 0").select("window", "term", "offset")
    # A word that text may leave out before the first place cannot start a window there.
    places = postings.join(first, "term").select("doc_id", "window", (F.col("position") - F.col("offset")).alias("start"))
    places = places.where(F.col("start") >= -slack)
    rare_lists = postings.join(rarest.select("term").distinct(), "term", "left_semi")
    few = rarest.withColumn("all_bits", F.expr(f"least(all_bits, shiftleft(1L, {RAREST}) - 1)")).drop("rank")
    places = stage_table(_standing(places, few, rare_lists, slack), "places")
    possible = stage_table(places.select("doc_id").distinct(), "possible-documents")
    near = postings.join(possible, "doc_id", "left_semi")
    return _standing(places, ranked.drop("rank"), near, slack)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """How much of each document stands in benchmark windows, and of which items.

    ``n_hit`` counts the document's words inside any occurrence. A null text
    has no words; a null ``item_id`` is no item, though its windows hit. Rows
    that share a ``doc_id`` are searched together.
    """
    if not 1 <= window_words <= 62:
        raise ValueError("window_words must be from 1 to 62")
    windows = benchmark_windows(benchmark, window_words)
    vocabulary = windows.select("word").distinct().withColumn("term", F.monotonically_increasing_id())
    ends = docs.sparkSession.createDataFrame([(END, -1)], "word string, term bigint")
    vocabulary = stage_table(vocabulary.union(ends), "benchmark-words")
    windows = windows.join(vocabulary, "word").drop("word")
    postings = build_index(docs, vocabulary)
    found = stage_table(find_windows(postings.where("term >= 0"), windows, slack), "found-windows")

    named = found.join(windows.select("window", "item_id", "length").distinct(), "window")
    # Words of an occurrence that none before it has covered.
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = named.select("doc_id", F.greatest("start", F.lit(0)).alias("start"), (F.col("start") + F.col("length")).alias("end")).distinct()
    covered = spans.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    new_words = F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))
    hits = covered.groupBy("doc_id").agg(F.sum(new_words).alias("n_hit"))
    items = named.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))

    lengths = postings.where("term = -1").select("doc_id", F.col("position").cast("bigint").alias("n_words"))
    no_items = F.array().cast("array<string>")
    return (
        lengths.join(hits.join(items, "doc_id"), "doc_id", "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("bigint"))
        .withColumn("items", F.coalesce("items", no_items))
    )
