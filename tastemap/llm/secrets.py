"""Secret scans: fixed rules for known forms, and a trained network for every other candidate.

Every unbroken string long enough to be a secret is a candidate, whether or not
it has digits. The network reads long ones in overlapping windows, so that a key
in the middle of a long address is seen like any other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.secret_model import BEFORE, BEHIND, INSIDE, SecretModel, view
from tastemap.llm.texts import map_texts
from tastemap.session import stage_table

KINDS = ("assign", "access", "hex", "learned")

_ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Hexadecimal runs are matched whole, so asking for 16 here drops none that would be long enough.
_HEX = re.compile(r"[0-9a-f]{16,}")
# Any other string that could be a secret: as long as the shortest that a rule takes, and without
# white space, quotes, brackets, commas and the like, which separate values.
LEAST = 12
_CHARACTERS = r"[A-Za-z0-9!#$%&*+./:=?@^_~-]"
_CANDIDATE = re.compile(rf"(?<!{_CHARACTERS}){_CHARACTERS}{{{LEAST},}}+")

# Labelled views are dealt into folds. The first ones are held back for the threshold, the network learns from the others.
FOLDS, HELD_BACK = 16, 4
# Views that one task learns from in a round, unless there are more than MOST_PARTS times as many.
PART_VIEWS, MOST_PARTS = 8192, 256
# Steps of training that even a small table gets.
LEAST_STEPS = 300
RECALL = 0.98
# Outputs of the network are counted to this fraction of a unit.
OUTPUT_STEPS = 256
# Windows that the network reads at once.
BATCH = 512


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def rule_spans(text: str) -> list[Span]:
    """Matches of the fixed rules, by start and kind."""
    found = []
    if ":" in text or "=" in text:
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def overlapping(places: Iterable[tuple[int, int]], spans: list[Span], least: int) -> list[bool]:
    """Whether each place, in order, shares at least ``least`` characters with a span. Spans are never shorter."""
    apart: list[list[int]] = []
    for span in spans:
        if apart and span.start < apart[-1][1]:
            apart[-1][1] = max(apart[-1][1], span.end)
        else:
            apart.append([span.start, span.end])
    shared, i = [], 0
    for start, end in places:
        while i < len(apart) and apart[i][1] < start + least:
            i += 1
        shared.append(i < len(apart) and apart[i][0] + least <= end)
    return shared


def candidates(text: str, known: list[Span]) -> list[tuple[int, int, bool]]:
    """Start and end of every candidate, and whether a rule has found it or a part of it."""
    places = [m.span() for m in _CANDIDATE.finditer(text)]
    return [(*place, found) for place, found in zip(places, overlapping(places, known, 1))]


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """The parts in which the network reads a candidate; each overlaps the next by half."""
    starts = [*range(start, end - INSIDE, INSIDE // 2), max(start, end - INSIDE)]
    return [(a, min(end, a + INSIDE)) for a in starts]


def _view(text: str, start: int, end: int) -> np.ndarray:
    return view(text[max(0, start - BEFORE) : start], text[start:end], text[end : end + BEHIND])


def labelled_findings(docs: DataFrame) -> DataFrame:
    """One row for each window of a candidate: its characters in context, and label 1 where a rule vouches for them.

    Windows of a finding that show less than ``LEAST`` characters of it are left out.
    """

    def rows(keys: list, texts: list[str]) -> list:
        views, labels = [], []
        for text in texts:
            known = rule_spans(text)
            parts = [(*part, found) for start, end, found in candidates(text, known) for part in windows(start, end)]
            for (start, end, found), shown in zip(parts, overlapping([part[:2] for part in parts], known, LEAST)):
                if found == shown:
                    views.append(_view(text, start, end).tobytes())
                    labels.append(int(found))
        return [views, labels]

    return map_texts(docs, "doc_id", "text", "view binary, label int", rows)


def _views(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _learn(model: SecretModel, views: DataFrame, parts: int, steps: int) -> None:
    """One round: each part of the views trains a copy of the model in its own task; the mean of the copies is taken."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            # The order must not depend on how the rows arrive.
            part = pa.Table.from_batches(held).sort_by([("view", "ascending"), ("label", "ascending")])
            model.fit(_views(part["view"]), part["label"].to_numpy().astype(np.float32), steps)
            yield pa.RecordBatch.from_pydict({"part": part["part"][:1].combine_chunks(), "weights": [model.packed()]})

    part = F.pmod(F.xxhash64("view", "copy"), F.lit(parts)).cast("int")
    dealt = views.select("view", "label", part.alias("part")).repartitionById(parts, F.col("part"))
    trained = dealt.mapInArrow(run, "part int, weights binary").collect()
    model.take_mean([bytes(row["weights"]) for row in sorted(trained)])


def _output_counts(model: SecretModel, views: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The model's distinct outputs for the views, rounded down, with their label and number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = np.floor(np.clip(model.logits(_views(batch["view"])), -30, 30) * OUTPUT_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"output": outputs, "label": batch["label"]})

    outputs = views.select("view", "label").mapInArrow(run, "output int, label int")
    counted = outputs.groupBy("output", "label").count().orderBy("output", "label").toPandas()
    return counted["output"].to_numpy() / OUTPUT_STEPS, counted["label"].to_numpy(), counted["count"].to_numpy(np.float64)


def train_model(docs: DataFrame, recall: float = RECALL) -> SecretModel | None:
    """Trains on every distinct labelled view of the table; None when there are too few of either label.

    In each round tasks train copies of the network side by side, on views that
    no other round has. Views of the rarer label are repeated until they are a
    quarter. The threshold comes from all held-back views. Only weights and
    counts reach the driver, and folds and parts go by the views' hashes, so
    the model does not depend on how the table is partitioned.
    """
    fold = F.pmod(F.xxhash64("view"), F.lit(FOLDS)).cast("int")
    labelled = stage_table(labelled_findings(docs).distinct().withColumn("fold", fold), "labelled-findings", ("fold",))
    held_back = F.col("fold") < HELD_BACK
    counts = {(label, held): n for label, held, n in labelled.groupBy("label", held_back).count().collect()}
    learned = [counts.get((label, False), 0) for label in (0, 1)]
    if min(learned[label] + counts.get((label, True), 0) for label in (0, 1)) < 20 or not (all(learned) and (1, True) in counts):
        return None
    copies = [max(1, learned[1 - label] // (3 * learned[label])) for label in (0, 1)]
    parts = -(-(learned[0] * copies[0] + learned[1] * copies[1]) // PART_VIEWS)
    rounds = min(FOLDS - HELD_BACK, parts)
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])))
    model = SecretModel()
    for i in range(rounds):
        views = labelled.where(~held_back & (F.col("fold") % rounds == i)).withColumn("copy", copy)
        _learn(model, views, min(MOST_PARTS, -(-parts // rounds)), -(-LEAST_STEPS // rounds))
    model.calibrate_counts(*_output_counts(model, labelled.where(held_back)), recall)
    return model


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Secrets of each whole text as ``kind:start:end`` in code points.

    What the rules find always stays; the model adds candidates that pass its
    threshold in any of their windows. A null or empty text has none. Rows that
    repeat are each scanned; an empty table gives an empty table.
    """

    def rows(keys: list, texts: list[str]) -> list:
        known = [rule_spans(text) for text in texts]
        added: list[list[Span]] = [[] for _ in texts]
        open_: list[tuple[int, Span, tuple[int, int]]] = []
        if model:
            for i, text in enumerate(texts):
                for start, end, found in candidates(text, known[i]):
                    if not found:
                        open_ += [(i, Span(start, 3, end), part) for part in windows(start, end)]
            for begin in range(0, len(open_), BATCH):
                batch = open_[begin : begin + BATCH]
                chances = model.chances(np.stack([_view(texts[i], *part) for i, _, part in batch]))
                for (i, span, _), chance in zip(batch, chances):
                    if chance >= model.threshold and span not in added[i][-1:]:
                        added[i].append(span)
        count = lambda kind: [sum(s.kind == kind for s in spans) for spans in known]
        digests = [hashlib.sha256(join_spans(spans).encode()).hexdigest() for spans in known]
        return [keys, count(0), count(1), count(2), digests, [join_spans(sorted(a + b)) for a, b in zip(known, added)]]

    fields = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_texts(docs, "doc_id", "text", fields, rows)
