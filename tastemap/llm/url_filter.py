"""Judges URLs by rules, and those without a rule by how their characters read.

Two Markov models learn which character follows the three before it, one from
the URLs that the rules allow and one from those they block. A context that was
seen less gives more weight to the shorter one inside it, down to a uniform
choice, so the order varies with what is known. The score of a URL is the
difference of both log-likelihoods for each character. A fifth of the ruled
URLs takes no part in learning; the threshold is the score that parts the
allowed from the blocked ones among them best.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.session import stage_table

ALLOW, BLOCK = "allow", "block"
# Characters that the models tell apart; any other is OTHER, and EDGE stands before and after the text.
KNOWN = string.ascii_lowercase + string.digits + "/.-"
OTHER, EDGE = "~", "^"
# A gram is a character with its whole context, so at most 41 ** 4 = 2.8 million exist.
GRAM = 4
_SYMBOLS = len(KNOWN) + 2
_SCORES_IN_ONE = 1000


@dataclass
class UrlModel:
    """``grams``: how often each gram occurs in allowed and blocked URLs; ``threshold``: the least score to allow."""

    grams: DataFrame
    threshold: float


def _lower_case(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """The host behind the first ``://`` in lower case; empty for null or without it."""
    return _lower_case(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then the start of a path) that fits the host or a domain above it; else null."""
    found = []
    for rule in sorted(rules, key=lambda text: (-len(text), text)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(url: Column) -> Column:
    """One gram for each character of the URL and one for its end."""
    known = F.regexp_replace(_lower_case(F.coalesce(url, F.lit(""))), f"[^{KNOWN}]", OTHER)
    padded = F.concat(F.lit(EDGE * (GRAM - 1)), known, F.lit(EDGE))
    return F.regexp_extract_all(padded, F.lit(f"(?=({'.' * GRAM}))"), F.lit(1))


def _log_ratios(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """``gram, ratio`` for each wanted gram: log-probability of its last character when allowed less that when blocked."""
    sides = ("allowed", "blocked")
    ratios = wanted.select("gram", *[F.lit(1 / _SYMBOLS).alias(side) for side in sides])
    for size in range(1, GRAM + 1):
        seen = counts.groupBy(F.right("gram", F.lit(size)).alias("tail")).agg(*[F.sum(side).alias(f"n_{side}") for side in sides])
        context = F.substring("tail", 1, size - 1).alias("context")
        totals = [F.sum(f"n_{side}").alias(f"all_{side}") for side in sides]
        followers = [F.count_if(F.col(f"n_{side}") > 0).alias(f"kinds_{side}") for side in sides]
        contexts = seen.groupBy(context).agg(*totals, *followers)
        ratios = ratios.withColumn("tail", F.right("gram", F.lit(size))).withColumn("context", F.substring("tail", 1, size - 1))
        ratios = ratios.join(seen, "tail", "left").join(contexts, "context", "left").na.fill(0)
        better = []
        for side in sides:
            n, total, kinds = F.col(f"n_{side}"), F.col(f"all_{side}"), F.col(f"kinds_{side}")
            better.append(F.when(total > 0, (n + kinds * F.col(side)) / (total + kinds)).otherwise(F.col(side)).alias(side))
        ratios = ratios.select("gram", *better)
    return ratios.select("gram", (F.log("allowed") - F.log("blocked")).alias("ratio"))


def score_urls(pages: DataFrame, grams: DataFrame) -> DataFrame:
    """``pages`` with ``score``, the log-likelihood difference for each character of ``url``.

    A null URL is scored as an empty one. Repeated rows stay apart.
    """
    kept = [c for c in pages.columns if c != "score"]
    rows = pages.select(F.struct(F.monotonically_increasing_id().alias("id"), F.struct(*kept).alias("page")).alias("row"))
    rows = rows.select("row", F.explode(_grams(F.col("row.page.url"))).alias("gram"))
    ratios = stage_table(_log_ratios(rows.select("gram").distinct(), grams), "url-grams")
    # The number of grams has a fixed bound, whatever the number of URLs.
    scored = rows.join(F.broadcast(ratios), "gram").groupBy("row").agg(F.avg("ratio").alias("score"))
    return scored.select("row.page.*", "score")


def _best_threshold(scored: DataFrame) -> float:
    """The score that parts allowed from blocked URLs with the fewest errors, each side counted as a share of itself.

    It lies halfway between the scores on both sides of it.
    """
    bins = scored.groupBy(F.round(F.col("score") * _SCORES_IN_ONE).cast("bigint").alias("bin"))
    bins = bins.agg(F.count_if(F.col("verdict") == ALLOW).alias("allowed"), F.count_if(F.col("verdict") == BLOCK).alias("blocked"))
    # A character's ratio stays within some tens either way, so the bins are few whatever the number of URLs.
    by_score = Window.orderBy("bin")
    below, all_bins = by_score.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda side: F.try_divide(F.sum(side).over(below), F.sum(side).over(all_bins))
    gains = bins.select(((F.col("bin") + F.lag("bin").over(by_score)) / 2).alias("middle"), (share("blocked") - share("allowed")).alias("gain"))
    best = gains.where("gain > 0").orderBy(F.desc("gain"), F.abs("middle"), "middle").first()
    return best["middle"] / _SCORES_IN_ONE if best else 0.0


def learn(pages: DataFrame) -> UrlModel:
    """Learns from pages with a ``url`` and a ``verdict``; rows without a verdict are left out.

    Without URLs of both verdicts to part, the threshold is 0.
    """
    known = pages.where(F.col("verdict").isNotNull()).select("url", "verdict")
    checked = F.crc32(F.coalesce("url", F.lit(""))) % 5 == 0
    grams = known.where(~checked).select("verdict", F.explode(_grams(F.col("url"))).alias("gram")).groupBy("gram")
    grams = grams.agg(F.count_if(F.col("verdict") == ALLOW).alias("allowed"), F.count_if(F.col("verdict") == BLOCK).alias("blocked"))
    grams = stage_table(grams, "url-gram-counts")
    return UrlModel(grams, _best_threshold(score_urls(known.where(checked), grams)))


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, url, host, path, rule, verdict, score`` of every page.

    The longest matching rule decides; the models, learned from all pages with a
    rule, decide the rest. A null URL has an empty host and path and is scored
    as an empty text. Other columns are never read. Repeated rows stay apart, and
    an empty table gives an empty result.
    """
    ruled = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = ruled.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()])
    ruled = ruled.withColumn("verdict", decided)
    model = learn(ruled)
    by_score = F.when(F.col("score") >= model.threshold, ALLOW).otherwise(BLOCK)
    return score_urls(ruled, model.grams).withColumn("verdict", F.coalesce("verdict", by_score))
