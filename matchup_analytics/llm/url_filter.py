"""URL filter: host rules first, then the log-likelihood ratio of two character models.

The rules decide some URLs outright.  Those URLs train two Markov models of
URL characters, one for accepted and one for rejected URLs.  Each model mixes
contexts of two, one and no characters, trusting longer ones by their counts.
A URL without a rule is judged by the mean difference of the models'
log-likelihoods per character, against a threshold calibrated on the rule-made
verdicts.  Everything runs in column expressions; the models are tables of
fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_analytics.llm.columns import lower_ascii
from matchup_analytics.sources.tables import read_table

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Characters that the models tell apart; 0 stands for the start, the last class for all others.
SIGNS = "abcdefghijklmnopqrstuvwxyz0./-_?=&:%#"
CLASSES = len(SIGNS) + 2
#: Weight of a shorter context's estimate, in characters seen.
PRIOR = 4.0
#: Scores are calibrated in steps of this size.
STEP = 0.01


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, "(?s)://(.*)", 1))
    after = F.coalesce(after, F.lit(""))
    host = lower_ascii(F.regexp_extract(after, "^[^/?#]*", 0))
    return host, F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a host or its parent domain and the path's start, with its verdict."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, said in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    return found, verdict


def _char_codes(url: Column) -> Column:
    """For each character and the end, a number for it and the two before it."""
    classes = [len(SIGNS) + 1] * 128
    for k, sign in enumerate(SIGNS):
        classes[ord(sign)] = k + 1
    for digit in "123456789":
        classes[ord(digit)] = classes[ord("0")]
    table = F.array(*map(F.lit, classes))
    chars = F.filter(F.split(lower_ascii(F.coalesce(url, F.lit(""))), ""), lambda c: c != "")
    own = F.transform(chars, lambda c: F.element_at(table, F.least(F.ascii(c), F.lit(127)) + 1))
    row = F.concat(F.array(F.lit(0), F.lit(0)), own, F.array(F.lit(0)))
    size = F.size(chars) + 1
    pairs = F.zip_with(F.slice(row, F.lit(1), size), F.slice(row, F.lit(2), size), lambda a, b: a * CLASSES + b)
    return F.zip_with(pairs, F.slice(row, F.lit(3), size), lambda ab, c: ab * CLASSES + c)


def _log_model(counts: dict[int, int]) -> list[float]:
    """log P(c | a, b) for every code, from counts of codes."""
    k = CLASSES
    one, two, context, previous = [0] * k, [0] * k**2, [0] * k**2, [0] * k
    for code, n in counts.items():
        one[code % k] += n
        two[code % k**2] += n
        context[code // k] += n
        previous[code // k % k] += n
    total = sum(one)
    p1 = [(n + 1 / k) / (total + 1) for n in one]
    p2 = [(two[i] + PRIOR * p1[i % k]) / (previous[i // k] + PRIOR) for i in range(k**2)]
    return [
        math.log((counts.get(i, 0) + PRIOR * p2[i % k**2]) / (context[i // k] + PRIOR))
        for i in range(k**3)
    ]


def _threshold(scores: DataFrame) -> float:
    """The score from which on to allow, with the best mean accuracy over both verdicts."""
    bins = scores.groupBy("verdict", F.floor(F.col("score") / STEP).alias("bin")).count().collect()
    total = {v: sum(r["count"] for r in bins if r.verdict == v) for v in ("allow", "block")}
    if not all(total.values()):
        return 0.0
    weight: dict[int, float] = {}
    for r in bins:
        sign = -1 if r.verdict == "allow" else 1
        weight[r.bin] = weight.get(r.bin, 0.0) + sign * r["count"] / total[r.verdict]
    best, gain, passed = min(weight), 0.0, 0.0
    for place in sorted(weight):
        passed += weight[place]
        if passed > gain:
            best, gain = place + 1, passed
    return best * STEP


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score of every URL.

    ``pages`` has page_id and url; other columns are ignored and repeated rows
    give repeated results.  A null or empty URL has empty parts and is judged by
    the probability of an immediate end.  Without rule-made verdicts of either
    kind the models have nothing to compare: scores above or at 0 are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, said = rule_for(F.col("host"), F.col("path"), rules)
    judged = parts.select("*", rule.alias("rule"), said.alias("said"))
    coded = judged.withColumn("codes", _char_codes(F.col("url")))

    known = coded.where("said is not null")
    counts = known.select("said", F.explode("codes").alias("code")).groupBy("said", "code").count()
    seen: dict[str, dict[int, int]] = {"allow": {}, "block": {}}
    for r in counts.collect():  # at most two rows for each of CLASSES ** 3 codes
        seen[r.said][r.code] = r["count"]
    accepted, rejected = _log_model(seen["allow"]), _log_model(seen["block"])
    ratios = ",".join(f"{a - b:.4f}" for a, b in zip(accepted, rejected, strict=True))
    ratio = F.split(F.lit(ratios), ",").cast("array<double>")
    total = F.aggregate("codes", F.lit(0.0), lambda s, c: s + F.element_at(ratio, c + 1))
    score = total / F.size("codes")

    limit = _threshold(known.select(F.col("said").alias("verdict"), score.alias("score")))
    verdict = F.coalesce("said", F.when(F.col("score") >= limit, "allow").otherwise("block"))
    scored = coded.select("page_id", "host", "path", "rule", "said", score.alias("score"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by the character models."""
    return filter_urls(read_table(spark, data_dir, "pages"))
