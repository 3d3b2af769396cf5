"""Manifests, periodic runs and URL verdicts against plain versions, on small rows with odd ones among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemap.llm import merkle, periodic_runs, url_filter


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_levels(nodes):
    """All levels of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def siblings(levels, place):
    found = []
    for nodes in levels[:-1]:
        found.append(nodes[place ^ 1] if place ^ 1 < len(nodes) else "")
        place //= 2
    return found


def expected_manifest(rows):
    """``{leaf: [(subroot, root, witness digests)]}`` of rows ``(group, key, leaf)``."""
    groups = sorted({g for g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees.append(tree_levels([leaf for _, _, leaf in own]))
    top = tree_levels([levels[-1][0] for levels in trees])
    found = []
    for g, levels in enumerate(trees):
        for place, leaf in enumerate(levels[0]):
            proof = [s for s in siblings(levels, place) + siblings(top, g) if s]
            found.append((leaf, levels[-1][0], top[-1][0], sha("".join(proof))))
    return sorted(found)


@pytest.mark.parametrize("sizes", [[1], [5], [1, 2, 3, 9], [40, 1, 17], [8, 8, 8, 8, 8]])
def test_manifest_equals_trees_built_in_one_piece(spark, sizes):
    names = [None, "B", "a", "é", ""]
    rows = [(names[g], choose, sha(f"{g}/{choose}")) for g, size in enumerate(sizes) for choose in random.Random(g).sample(range(99), size)]
    rows += [rows[0], (None, None, sha("no key"))]
    # Input columns named like result or working columns are no trouble.
    leaves = spark.createDataFrame([(*r, "x", 3) for r in rows], "lang string, doc_id long, leaf string, root string, tree long")
    # Blocks of four leaves, so that blocks, and blocks of blocks, are joined.
    found = merkle.build_manifest(leaves.repartition(3), "lang", ["doc_id"], block_levels=2)
    proof = merkle.witness_digest(F.col("witness"))
    got = found.select("leaf", "subroot", "root", proof, merkle.folded_root(F.col("leaf"), F.col("witness"))).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected_manifest(rows)
    assert all(r[4] == r["root"] for r in got)
    wrong = found.select("root", merkle.folded_root(F.sha2("leaf", 256), F.col("witness")).alias("folded"))
    assert wrong.where("folded = root").count() == 0


def test_manifest_of_nothing_and_row_digests(spark):
    empty = spark.createDataFrame([], "lang string, doc_id long, leaf string")
    assert merkle.build_manifest(empty, "lang", ["doc_id"]).collect() == []
    row = spark.createDataFrame([(12, "é:", None)], "a long, b string, c string")
    assert row.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sha("2:123:é:-")


def plain_runs(words):
    """Every run by comparing the text with itself at each lag."""
    found, n = [], len(words)
    covered = set()
    for lag in range(1, n // 4 + 1):
        begin = None
        for i in range(lag, n + 1):
            if i < n and words[i] == words[i - lag]:
                begin = i if begin is None else begin
            elif begin is not None:
                start, length = begin - lag, i - begin + lag
                if length >= max(6, 4 * lag) and not any((start, length, p) in covered for p in range(1, lag)):
                    found.append((start, length, lag))
                covered.add((start, length, lag))
                begin = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts():
    choose = random.Random(11)
    for _ in range(400):
        words = []
        while len(words) < choose.randint(0, 160):
            stretch = choose.choices([b"a", b"b", b"c", b"the"], k=choose.randint(1, 14))
            words += (stretch * choose.randint(1, 7))[choose.randint(0, 3) :]
        yield words


def test_runs_equal_a_comparison_at_every_lag():
    for words in periodic_texts():
        assert periodic_runs.find_runs(words) == plain_runs(words), words


def test_long_texts_take_time_in_proportion():
    one_word = [b"a"] * 1_000_000
    assert periodic_runs.find_runs(one_word) == [(0, 1_000_000, 1)]
    stretch = [b"%d" % i for i in range(100_000)]
    assert periodic_runs.find_runs([b"x", *stretch * 4, b"y"]) == [(1, 400_000, 100_000)]


def test_run_report_on_odd_texts(spark):
    texts = [None, "", " \n ", "a a a a a a", "x\xa0y z\tx\xa0y z\nx\xa0y z x\xa0y z end", "a b " * 3 + "b " * 6, "a a a a a a"]
    docs = spark.createDataFrame([(i % 6, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, start string")
    got = periodic_runs.run_report(periodic_runs.periodic_runs(docs.repartition(2))).collect()
    by_text = {}
    for row in got:
        by_text.setdefault(row["doc_id"], []).append(tuple(row)[1:6])
    nothing = (0, None, None, None, None)
    assert by_text[0] == [nothing, (1, 0, 6, 1, 6000)] or by_text[0] == [(1, 0, 6, 1, 6000), nothing]
    assert by_text[1] == by_text[2] == [nothing]
    assert by_text[3] == [(1, 0, 6, 1, 6000)]
    assert by_text[4] == [(1, 0, 8, 2, 4000)]
    assert by_text[5] == [(1, 5, 7, 1, 7000)]
    five = next(r for r in got if r["doc_id"] == 5)
    assert five["runs_sha256"] == sha("5,7,1\n") and five["collapsed_sha256"] == sha("a b a b a b")
    assert periodic_runs.run_report(periodic_runs.periodic_runs(docs.limit(0))).collect() == []


RULES = {"org/": "allow", "example.org/bad/": "block", "com/de/": "block"}


def test_rules_take_the_longest_match(spark):
    cases = {
        "http://WWW.Example.ORG/bad/x?y": ("www.example.org", "/bad/x", "example.org/bad/", "block"),
        "https://example.org/Bad/": ("example.org", "/Bad/", "org/", "allow"),
        "http://badexample.org/bad/": ("badexample.org", "/bad/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, None),
        "http://example.com/de/#a/b": ("example.com", "/de/", "com/de/", "block"),
        "http://a.com?x=://b.org/": ("a.com", "", None, None),
        "example.org/bad/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, 1, "x") for i, url in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, gram int, verdict string").repartition(2)
    got = url_filter.judge(pages, RULES).collect()
    assert len(got) == len(rows)
    for row in got:
        host, path, rule, verdict = list(cases.values())[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert url_filter.judge(pages.limit(0), RULES).collect() == []


def plain_score(url, learned):
    """Mean log-ratio of a URL's characters, from texts learned for each side, one character at a time."""
    fold = lambda text: "^^^" + re.sub(r"[^a-z0-9/.\-]", "~", (text or "").lower()) + "^"

    def likelihood(text, known):
        counts = Counter(t[i - k : i + 1] for t in map(fold, known) for i in range(3, len(t)) for k in range(4))
        total = 0.0
        for i in range(3, len(text)):
            chance = 1 / 41
            for k in range(4):
                context = text[i - k : i]
                after = [n for gram, n in counts.items() if len(gram) == k + 1 and gram[:-1] == context]
                if after:
                    chance = (counts[text[i - k : i + 1]] + len(after) * chance) / (sum(after) + len(after))
            total += math.log(chance)
        return total

    text = fold(url)
    return (likelihood(text, learned["allow"]) - likelihood(text, learned["block"])) / (len(text) - 3)


def made_urls():
    """Made-up addresses: the good ones hold words, the bad ones digits and junk."""
    choose = random.Random(5)
    for i in range(300):
        good = i % 2 == 0
        name = "".join(choose.choices(["news", "blog", "art", "wiki"] if good else ["win", "xx", "777", "-"], k=3))
        yield f"http://{name}.{choose.choice(['org', 'net'])}/{'a' if good else 'b'}", good


def test_scores_equal_a_plain_model_and_part_unseen_urls(spark):
    urls = list(made_urls())
    rules = {"org/a": "allow", "org/b": "block"}
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)] + [(999, None)], "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge(pages.repartition(3), rules).collect()}
    learned = {"allow": [], "block": []}
    for url, good in urls:
        if ".org/" in url and zlib.crc32(url.encode()) % 5:
            learned["allow" if good else "block"].append(url)
    for i in [0, 1, 2, 3, 50, 51, 999]:
        assert got[i]["score"] == pytest.approx(plain_score(urls[i][0] if i < 300 else None, learned), abs=1e-9)
    unseen = [(got[i]["verdict"] == "allow") == good for i, (url, good) in enumerate(urls) if got[i]["rule"] is None]
    assert len(unseen) > 100 and sum(unseen) > 0.95 * len(unseen)
