"""Plain-Python neighbourhood prediction, written straight from the definitions."""

from __future__ import annotations

import math
from collections import defaultdict


def pearson(xs: list[float], ys: list[float]) -> float:
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    num = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    dx = math.sqrt(sum((x - mx) ** 2 for x in xs))
    dy = math.sqrt(sum((y - my) ** 2 for y in ys))
    if dx == 0 or dy == 0:
        return 0.0
    return num / (dx * dy)


def predict(train: list[tuple[str, str, float]], test: list[tuple[str, str, float]], mode: str) -> dict:
    rows_by_user = defaultdict(list)
    lookup: dict[tuple[str, str], float] = {}
    for u, i, r in train:
        rows_by_user[u].append(r)
        lookup[(u, i)] = max(r, lookup.get((u, i), -math.inf))
    means = {u: sum(rs) / len(rs) for u, rs in rows_by_user.items()}
    items_of = defaultdict(set)
    raters_of = defaultdict(set)
    for (u, i) in lookup:
        items_of[u].add(i)
        raters_of[i].add(u)

    def weight(a: str, b: str) -> float:
        lo, hi = min(a.encode(), b.encode()), max(a.encode(), b.encode())
        lo, hi = lo.decode(), hi.decode()
        shared = sorted(items_of[lo] & items_of[hi])
        if not shared:
            return 0.0
        return pearson([lookup[(lo, i)] for i in shared], [lookup[(hi, i)] for i in shared])

    out = {}
    for u, i, _ in test:
        if (u, i) in out:
            continue
        base = means.get(u, 0.0)
        num = den = 0.0
        for v in raters_of.get(i, ()):
            if v == u:
                continue
            if mode == "upper" and not v.encode() > u.encode():
                continue
            w = weight(u, v)
            if w == 0:
                continue
            num += w * (lookup[(v, i)] - means[v])
            den += abs(w)
        p = base + num / den if den > 0 else base
        out[(u, i)] = min(5.0, max(0.0, p))
    return out
