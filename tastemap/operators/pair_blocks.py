"""User pairs and their weights, block by block.

The number of user pairs that share a business grows with the square of the
ratings, so neither the pairs nor their sums may be shuffled. Users are dealt
into blocks instead, and every two blocks (and each block with itself) form a
cell. A rating is sent to the cells of its user's block, ``BLOCKS`` of them, so
the shuffle grows with the ratings alone. Every pair of users meets in exactly
one cell, with all ratings of both: its sums are complete there and leave the
task only as result rows.

Inside a cell the raters are sorted by business, and one user at a time is
compared with the raters of that user's businesses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.exprs import COVARIANCE_ROUNDING

# Blocks of users; there are BLOCKS * (BLOCKS + 1) / 2 cells.
BLOCKS = 8

# Result rows that leave a task together.
BATCH_ROWS = 200_000


def in_cells(ratings: DataFrame, blocks: int = BLOCKS, key: str = "user_id") -> DataFrame:
    """``ratings`` copied to the cells of the block that their ``key`` is in, one partition for each cell.

    ``_side`` tells the two blocks of a cell apart; it is -1 where a block meets itself.
    """
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    other = F.col("_other")
    low, high = F.least("_block", other), F.greatest("_block", other)
    side = F.when(F.col("_block") == other, -1).when(F.col("_block") < other, 0).otherwise(1)
    copies = ratings.withColumn("_block", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    placed = copies.select(*ratings.columns, side.cast("int").alias("_side"), (high * (high + 1) / 2 + low).cast("int").alias("_cell"))
    return placed.repartitionById(blocks * (blocks + 1) // 2, F.col("_cell")).drop("_cell")


def ordered_positions(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in ascending order (strings by their bytes), and each row's position among them."""
    coded = column.combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    order = pc.sort_indices(coded.dictionary).to_numpy()
    position = np.empty(len(order), np.int64)
    position[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), position[coded.indices.to_numpy()]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Cell:
    """The ratings of two blocks of users, with each business's raters side by side."""

    def __init__(self, table: pa.Table, above_only: bool):
        self.users, user = ordered_positions(table["user_id"])
        self.businesses, business = ordered_positions(table["business_id"])
        rating = table["rating"].to_numpy()
        side = table["_side"].to_numpy().astype(np.int64)
        rated = table["rating"].is_valid().to_numpy()
        own, partner = np.maximum(side, 0), np.where(side < 0, 0, 1 - side)
        self.partner_of = np.zeros(len(self.users), np.int64)
        self.partner_of[user] = partner
        self.side_of = np.zeros(len(self.users), np.int64)
        self.side_of[user] = own

        n = len(self.users)
        key = (business * 2 + own) * n + user
        order = np.flatnonzero(rated)[np.argsort(key[rated], kind="stable")]
        key = key[order]
        self.rater, self.rating = user[order], rating[order]
        self.deviation = table["deviation"].to_numpy()[order] if "deviation" in table.column_names else None

        # Rows by user and business, each with the range of raters it meets.
        rows = np.lexsort((business, user))
        self.row_business, self.row_rating, self.row_rated = business[rows], rating[rows], rated[rows]
        segment = (business[rows] * 2 + partner[rows]) * n
        self.start = np.searchsorted(key, segment + user[rows] + 1 if above_only else segment)
        self.count = np.maximum(np.searchsorted(key, segment + n) - self.start, 0)
        self.bounds = np.searchsorted(user[rows], np.arange(n + 1))
        self.slot = np.zeros(n, np.int64)

    def meet(self, u: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Raters of the user's rated businesses, both ratings, and the businesses, in their order."""
        rows = np.arange(self.bounds[u], self.bounds[u + 1])
        rows = rows[self.row_rated[rows]]
        counts = self.count[rows]
        at = spread(self.start[rows], counts)
        other, x, y = self.rater[at], np.repeat(self.row_rating[rows], counts), self.rating[at]
        business = np.repeat(self.row_business[rows], counts)
        apart = other != u
        return (other, x, y, business) if apart.all() else (other[apart], x[apart], y[apart], business[apart])

    def numbered(self, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct partner stands in ``other``, and for each place the number of its partner."""
        places = np.arange(len(other))
        self.slot[other[::-1]] = places[::-1]
        first = np.flatnonzero(self.slot[other] == places)
        self.slot[other[first]] = np.arange(len(first))
        return first, self.slot[other]

    def weights(self, u: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each partner of a user with the shared count, both co-rated means and the Pearson weight.

        The sums are taken over the distances from the pair's first ratings, so
        they are zero exactly where a side never varies.
        """
        other, x, y, _ = self.meet(u)
        first, pair = self.numbered(other)
        x0, y0 = x[first], y[first]
        x, y = x - x0[pair], y - y0[pair]
        total = lambda values: np.bincount(pair, values, len(first))
        n, sx, sy, sxy = np.bincount(pair, minlength=len(first)), total(x), total(y), total(x * y)
        va, vb = n * total(x * x) - sx * sx, n * total(y * y) - sy * sy
        cov = n * sxy - sx * sy
        related = (va > 0) & (vb > 0) & (np.abs(cov) > COVARIANCE_ROUNDING * (np.abs(n * sxy) + np.abs(sx * sy)))
        weight = np.zeros(len(first))
        weight[related] = np.clip(cov[related] / np.sqrt(va[related] * vb[related]), -1.0, 1.0)
        return other[first], n, x0 + sx / n, y0 + sy / n, weight


def _batches(parts: Iterator[tuple], build: Callable[..., dict]) -> Iterator[pa.RecordBatch]:
    """Joins small results and cuts long ones, then builds their columns."""
    held, size = [], 0
    for part in parts:
        for at in range(0, len(part[0]), BATCH_ROWS):
            held.append(tuple(column[at : at + BATCH_ROWS] for column in part))
            size += len(held[-1][0])
            if size >= BATCH_ROWS:
                yield pa.RecordBatch.from_pydict(build(*map(np.concatenate, zip(*held))))
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pydict(build(*map(np.concatenate, zip(*held))))


def _each_cell(ratings: DataFrame, above_only: bool, results: Callable[[Cell], Iterator[pa.RecordBatch]], schema: str, blocks: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield from results(Cell(pa.Table.from_batches(held), above_only))

    return in_cells(ratings, blocks).mapInArrow(run, schema)


def _usable(lookup: DataFrame) -> tuple[DataFrame, str, str]:
    types = dict(lookup.dtypes)
    return lookup.select("user_id", "business_id", "rating"), types["user_id"], types["business_id"]


def weighted_pairs(lookup: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``user_a < user_b, n_corated, corated_mean_a, corated_mean_b, weight`` for every pair sharing a business."""
    ratings, user, _ = _usable(lookup)

    def results(cell: Cell) -> Iterator[pa.RecordBatch]:
        def parts():
            for u in range(len(cell.users)):
                other, *figures = cell.weights(u)
                yield np.full(len(other), u), other, *figures

        def build(a, b, n, mean_a, mean_b, weight):
            return {"user_a": cell.users.take(pa.array(a)), "user_b": cell.users.take(pa.array(b)), "n_corated": n, "corated_mean_a": mean_a, "corated_mean_b": mean_b, "weight": weight}

        return _batches(parts(), build)

    schema = f"user_a {user}, user_b {user}, n_corated bigint, corated_mean_a double, corated_mean_b double, weight double"
    return _each_cell(ratings, True, results, schema, blocks)


def all_pairs(lookup: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``user_a < user_b, weight`` for every two users of ``lookup``, 0 where they share nothing."""
    ratings, user, _ = _usable(lookup)

    def results(cell: Cell) -> Iterator[pa.RecordBatch]:
        members = [np.flatnonzero(cell.side_of == side) for side in (0, 1)]

        def parts():
            weight_of = np.zeros(len(cell.users))
            for u in range(len(cell.users)):
                partners = members[cell.partner_of[u]]
                partners = partners[np.searchsorted(partners, u, "right") :]
                other, *_, weight = cell.weights(u)
                weight_of[other] = weight
                yield np.full(len(partners), u), partners, weight_of[partners]
                weight_of[other] = 0.0

        def build(a, b, weight):
            return {"user_a": cell.users.take(pa.array(a)), "user_b": cell.users.take(pa.array(b)), "weight": weight}

        return _batches(parts(), build)

    return _each_cell(ratings, True, results, f"user_a {user}, user_b {user}, weight double", blocks)


def shared_businesses(lookup: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``user_a < user_b, businesses, n_shared``: what both rated, in byte order, for every pair sharing a business."""
    ratings, user, business = _usable(lookup)

    def results(cell: Cell) -> Iterator[pa.RecordBatch]:
        for u in range(len(cell.users)):
            other, _, _, shared = cell.meet(u)
            if not len(other):
                continue
            first, pair = cell.numbered(other)
            n = np.bincount(pair)
            ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), cell.businesses.take(pa.array(shared[np.argsort(pair, kind="stable")])))
            a = cell.users.take(pa.array(np.full(len(first), u)))
            yield pa.RecordBatch.from_pydict({"user_a": a, "user_b": cell.users.take(pa.array(other[first])), "businesses": lists, "n_shared": n})

    def joined(cell: Cell) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in results(cell):
            held.append(batch)
            size += batch.num_rows
            if size >= BATCH_ROWS // 10:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return _each_cell(ratings, True, joined, f"user_a {user}, user_b {user}, businesses array<{business}>, n_shared bigint", blocks)


def _with_requests(lookup: DataFrame, means: DataFrame, requests: DataFrame) -> DataFrame:
    """Ratings with their distance from the rater's mean, and the requests as rows without a rating."""
    rated = lookup.join(means.select("user_id", "mean_rating"), "user_id", "inner").select(
        "user_id", "business_id", "rating", (F.col("rating") - F.col("mean_rating")).alias("deviation")
    )
    none = F.lit(None).cast("double")
    return rated.unionByName(requests.select("user_id", "business_id", none.alias("rating"), none.alias("deviation")))


def _contributions(cell: Cell) -> Iterator[tuple]:
    """For each user with requests: the user, and of each usable neighbour the business, neighbour, weight and deviation."""
    weight_of = np.zeros(len(cell.users))
    for u in range(len(cell.users)):
        rows = np.arange(cell.bounds[u], cell.bounds[u + 1])
        asked = rows[~cell.row_rated[rows]]
        if not cell.count[asked].any():
            continue
        other, *_, weight = cell.weights(u)
        weight_of[other] = weight
        counts = cell.count[asked]
        at = spread(cell.start[asked], counts)
        neighbour, business = cell.rater[at], np.repeat(cell.row_business[asked], counts)
        used = weight_of[neighbour] != 0
        neighbour = neighbour[used]
        yield u, business[used], neighbour, weight_of[neighbour], cell.deviation[at][used]
        weight_of[other] = 0.0


def contributions(lookup: DataFrame, means: DataFrame, requests: DataFrame, above_only: bool, blocks: int = BLOCKS) -> DataFrame:
    """``user_id, business_id, neighbour_id, weight, deviation`` for each request and rater with a weight.

    ``above_only`` takes only neighbours that sort after the user.
    """
    _, user, business = _usable(lookup)

    def results(cell: Cell) -> Iterator[pa.RecordBatch]:
        def build(u, i, v, weight, deviation):
            return {"user_id": cell.users.take(pa.array(u)), "business_id": cell.businesses.take(pa.array(i)), "neighbour_id": cell.users.take(pa.array(v)), "weight": weight, "deviation": deviation}

        return _batches(((np.full(len(i), u), i, *rest) for u, i, *rest in _contributions(cell)), build)

    schema = f"user_id {user}, business_id {business}, neighbour_id {user}, weight double, deviation double"
    return _each_cell(_with_requests(lookup, means, requests), above_only, results, schema, blocks)


def contribution_sums(lookup: DataFrame, means: DataFrame, requests: DataFrame, above_only: bool, blocks: int = BLOCKS) -> DataFrame:
    """:func:`contributions` summed up: ``user_id, business_id, above, n_neighbours, shift, weight``.

    A request has up to two rows from each cell: neighbours that sort after the
    user (``above``) and before. ``shift`` sums weight times deviation,
    ``weight`` the absolute weights.
    """
    _, user, business = _usable(lookup)

    def results(cell: Cell) -> Iterator[pa.RecordBatch]:
        def parts():
            for u, i, v, weight, deviation in _contributions(cell):
                group, place = np.unique(i * 2 + (v > u), return_inverse=True)
                total = lambda values: np.bincount(place, values, len(group))
                yield np.full(len(group), u), group // 2, group % 2 == 1, np.bincount(place, minlength=len(group)), total(weight * deviation), total(np.abs(weight))

        def build(u, i, above, n, shift, weight):
            return {"user_id": cell.users.take(pa.array(u)), "business_id": cell.businesses.take(pa.array(i)), "above": above, "n_neighbours": n, "shift": shift, "weight": weight}

        return _batches(parts(), build)

    schema = f"user_id {user}, business_id {business}, above boolean, n_neighbours bigint, shift double, weight double"
    return _each_cell(_with_requests(lookup, means, requests), above_only, results, schema, blocks)
