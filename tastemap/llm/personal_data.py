"""Personal data: known forms by pattern, further identifiers by the contexts that known ones stand in.

Entities of known form are seeds. The words around them form lexical patterns.
Patterns and the strings in their slots make a graph, which is scored in
rounds: a pattern is as good as its strings, a string as good as its best
pattern. Strings in patterns of high confidence count as personal data too.
Everything is DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.texts import ROW_KEY, row_texts, with_row_key
from tastemap.session import stage_table

KINDS = ("email", "ip", "card", "phone")

# Each pattern finds the same matches as its plain form in the comment. Possessive
# parts, and starting only where a run starts or the last match ended, keep long
# runs of letters or digits from being read again and again.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a pattern may discover: a string in one piece with a digit or an at sign,
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
# or neighbouring groups of digits with spaces, brackets, dots or hyphens between them.
DIGIT_GROUPS = r"(?<!\S)[+(\[]*+[0-9]++(?:[\x20()\[\].-]++[0-9]++(?![\w@]))++"
CANDIDATE_DIGITS = 5

ROUNDS = 3
CONFIDENCE = 0.9
# Different seeds, or strings as sure as these, that a pattern needs before it may score strings.
SUPPORT = 5


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches in order, with the length of the text before each and the words on both sides."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    gaps = F.split(text, pattern, -1)
    zipped = F.arrays_zip(found.alias("value"), gaps.alias("gap"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"))
    return F.transform(
        F.filter(zipped, lambda x: x["value"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("index"),
            x["value"].alias("value"),
            F.length(x["gap"]).alias("gap"),
            F.regexp_extract(x["gap"], r"(?<!\S)(\S++)\s*+$", 1).alias("left"),
            F.regexp_extract(x["next"], r"^\s*+(\S++)", 1).alias("right"),
        ),
    )


def _luhn(digits: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (d.cast("int") > 4), 9).otherwise(0)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(kind == "ip", value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "candidate", value.contains("@") | (F.length(digits) >= CANDIDATE_DIGITS))
        .when(kind == "groups", value.contains(" ") & (F.length(digits) >= CANDIDATE_DIGITS))
        .otherwise(True)
    )


def find_strings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents as ``(row, doc_id)``, and every valid match and candidate in them by place."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:string,index:int,value:string,gap:int,left:string,right:string>>")
    digits, at = text.rlike("[0-9]"), text.contains("@")
    gates = {"email": at, "ip": digits, "card": digits, "phone": digits & text.contains("+"), "candidate": digits | at, "groups": digits}
    patterns = PATTERNS | {"candidate": CANDIDATE, "groups": DIGIT_GROUPS}
    found = F.concat(*(F.when(gates[kind], _matches(text, pattern, kind)).otherwise(none) for kind, pattern in patterns.items()))
    rows = stage_table(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found")), "matches")

    placed = rows.select("row", F.explode("found").alias("x")).select("row", "x.*")
    so_far = Window.partitionBy("row", "kind").orderBy("index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("value")
    placed = placed.withColumn("end", F.sum(F.col("gap") + length).over(so_far)).withColumn("start", F.col("end") - length)
    return rows.select("row", "doc_id"), placed.where(_valid(F.col("kind"), F.col("value"))).drop("index", "gap")


def _apart(spans: DataFrame, others: DataFrame) -> DataFrame:
    """The spans that overlap none of the others."""
    others = others.select("row", F.col("start").alias("from"), F.col("end").alias("to"))
    overlap = (F.col("c.row") == F.col("s.row")) & (F.col("start") < F.col("to")) & (F.col("from") < F.col("end"))
    return spans.alias("c").join(others.alias("s"), overlap, "left_anti")


def contexts(strings: DataFrame) -> DataFrame:
    """Each string with the patterns it fills: the word before it, and the words on both sides."""
    left, right = F.lower("left"), F.lower("right")
    patterns = F.array(F.concat(left, F.lit(" _")), F.concat(left, F.lit(" _ "), right))
    return strings.where("left <> ''").withColumn("pattern", F.explode(patterns))


def score_strings(slots: DataFrame, confidence: float = CONFIDENCE, rounds: int = ROUNDS) -> DataFrame:
    """Scores ``(pattern, kind)`` over the graph of patterns and the distinct strings in their slots.

    ``slots`` has ``pattern``, ``value`` and ``kind``; the kind of a string that
    is no seed is ``candidate``. A string that scores ``confidence`` supports
    patterns like a seed, so what one round discovers leads to new patterns in the next.
    """
    edges = slots.groupBy("pattern", "value").agg(F.min(F.when(F.col("kind") != "candidate", F.col("kind"))).alias("seed"))
    edges = stage_table(edges, "pattern-strings")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("strings"))
    seeds = edges.where("seed is not null").select("pattern", "value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    open_ = edges.where("seed is null").select("pattern", "value")
    scored = seeds
    for _ in range(rounds):
        sums = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count_if(F.col("score") >= confidence).alias("support"))
        patterns = sums.where(F.col("support") >= SUPPORT).join(sizes, "pattern").withColumn("confidence", F.col("sum") / (F.col("strings") + 1))
        patterns = stage_table(patterns.select("pattern", "kind", "confidence"), "pattern-scores")
        best = open_.join(patterns, "pattern").groupBy("value", "kind").agg(F.max("confidence").alias("score"))
        scored = seeds.unionByName(open_.join(best, "value"))
    return patterns


def find_personal_data(docs: DataFrame, confidence: float = CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """``(row, doc_id)`` of all documents and their spans ``(row, kind, start, end, base)``.

    Ends are exclusive, in code points. ``base`` spans have a known form; the
    others stand in patterns of that confidence and overlap no base span. Null
    and empty texts have none.
    """
    rows, strings = find_strings(docs)
    strings = stage_table(strings, "strings")
    found = F.col("kind").isin("candidate", "groups")
    base = strings.where(~found)
    # A candidate that a seed covers, or lies in, is that seed; a string in a span of digit groups is a part of it.
    open_ = _apart(strings.where(found), base)
    groups = open_.where("kind = 'groups'")
    open_ = _apart(open_.where("kind = 'candidate'"), groups).unionByName(groups.withColumn("kind", F.lit("candidate")))
    slots = stage_table(contexts(base.unionByName(open_)), "slots")
    patterns = score_strings(slots, confidence).where(F.col("confidence") >= confidence)
    found = slots.where("kind = 'candidate'").drop("kind").join(patterns, "pattern")
    # The kind of its surest pattern; of equals the first by name.
    found = found.groupBy("row", "start", "end").agg(F.min(F.struct(-F.col("confidence"), "kind"))["kind"].alias("kind"))
    columns = ["row", "kind", "start", "end"]
    return rows, base.select(*columns, F.lit(True).alias("base")).union(found.select(*columns, F.lit(False)))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind in the order of ``KINDS``."""
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("order"), s["end"], s["kind"])))
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def report(docs: DataFrame) -> DataFrame:
    """For each document how many entities of each kind it has, and all spans as text."""
    rows, spans = find_personal_data(docs)
    span = F.struct("kind", "start", "end")
    grouped = spans.groupBy("row").agg(
        *(F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS),
        _joined(F.collect_list(F.when(F.col("base"), span))).alias("base_spans"),
        _joined(F.collect_list(span)).alias("spans"),
    )
    counts = [f"n_{kind}" for kind in KINDS]
    return rows.join(grouped, "row", "left").drop("row").na.fill(0, counts).na.fill("", ["base_spans", "spans"])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; other texts and columns stay as they are.

    Spans that overlap become one, named by the first. Each row is redacted at
    its own spans, whatever its ``doc_id``.
    """
    keyed = with_row_key(docs)
    rows, spans = find_personal_data(row_texts(keyed))
    spans = spans.join(rows.withColumnRenamed("doc_id", ROW_KEY), "row")
    before = Window.partitionBy(ROW_KEY).orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    # The text kept before a span, and the label unless the span continues another.
    part = F.struct("start", "end", "reached", "kind")
    parts = spans.where(F.col("end") > F.col("reached")).groupBy(ROW_KEY).agg(F.sort_array(F.collect_list(part)).alias("_parts"))
    # Written first, so that Spark knows its size and can send a small table to the texts instead of moving these.
    parts = stage_table(parts, "redactions")
    joined = keyed.join(parts, ROW_KEY, "left")
    cut = lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    label = lambda s: F.when(s["start"] >= s["reached"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
    cleaned = F.concat(
        F.concat_ws("", F.transform("_parts", lambda s: F.concat(cut(s["reached"], s["start"]), label(s)))),
        F.substring(F.col("text"), (F.element_at("_parts", -1)["end"] + 1).cast("int"), F.length("text")),
    )
    text = F.when(F.col("_parts").isNull(), F.col("text")).otherwise(cleaned)
    return joined.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns))
