"""Personal-data spans by weak supervision.

Candidate spans come from strict and loose expressions.  Three labelers vote
on each candidate (1 personal, 0 not, -1 abstain): a format check, a gazetteer
and the words just before the span.  Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is, and its posteriors
train a naive Bayes classifier on the shape of the span.  That classifier
decides about loose candidates; strict matches are always kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.spans import merged, no_spans, regex_spans
from propensity.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("format", "gazetteer", "context")

# Possessive forms keep Java's matcher linear and free of recursion on long runs. "\G" lets an address start
# right where the last one ended.
_WORD = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_WORD})){_WORD}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Looser forms: an address written out in words and a national number without "+".
LOOSE_EMAIL = r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z]{2,24}(?![A-Za-z])"
LOOSE_PHONE = r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Words that usually stand before a span of each kind.
CONTEXT = {
    "email": r"(?:e-?mail|mail|contact|write|reach|correo|courriel)",
    "ip": r"(?:ip|host|address|addr|server|client|login|from)",
    "card": r"(?:card|visa|mastercard|amex|payment|karte|carte|tarjeta)",
    "phone": r"(?:phone|tel|telephone|call|mobile|cell|fax|sms|telefon|tel[eé]fono)",
}
#: Mail hosts, public first octets, card issuer prefixes and calling codes, as expressions on the match.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])]\x20?)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu|it|nl|us)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
}


#: Where a candidate comes from: it passed its strict check, matched a loose form only, or failed the check.
VALID, LOOSE, FAILED = 0, 1, 2


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn checksum of a string of digits."""
    turned = F.split(F.reverse(number), "")

    def value(d: Column, i: Column) -> Column:
        n = d.cast("int")
        doubled = n * 2
        return F.when(i % 2 == 0, n).when(doubled > 9, doubled - 9).otherwise(doubled)

    plain = F.filter(turned, lambda d: d != "")
    return F.aggregate(F.transform(plain, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def strict_check(kind: int, match: Column) -> Column:
    """Whether a match of the kind's strict expression is valid."""
    number = digits(match)
    if kind == 1:
        return F.rlike(match, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == 2:
        return F.length(number).between(12, 19) & passes_luhn(number)
    if kind == 3:
        return F.length(number).between(9, 15)
    return F.lit(True)


def _by_kind(kind: Column, values: list[Column]) -> Column:
    out = F.when(kind == 0, values[0])
    for k, v in enumerate(values[1:], 1):
        out = out.when(kind == k, v)
    return out


def described(text: Column, s: Column, origin: int | Column) -> Column:
    """A candidate with its votes and the features of the final classifier."""
    match, kind = s["match"], s["kind"]
    near = F.lower(F.substring(text, F.greatest(s["start"] - 24, F.lit(0)) + 1, F.least(s["start"], F.lit(24))))
    origin = F.lit(origin) if isinstance(origin, int) else origin
    even = F.rlike(match, F.lit(r"^\(?[0-9]{3}\)?([\x20.-])[0-9]{3}\1[0-9]{4}$"))
    form = F.when(origin == VALID, 1).when(origin == FAILED, 0).when(kind == 3, F.when(even, 1).otherwise(0))
    listed = _by_kind(kind, [F.rlike(match, F.lit(GAZETTEER[k])) for k in KINDS]).cast("int")
    named = _by_kind(kind, [F.rlike(near, F.lit(rf"\b{CONTEXT[k]}\b")) for k in KINDS])
    after = F.substring(text, s["end"] + 1, F.lit(1))
    return F.struct(
        s["start"].alias("start"),
        kind.alias("kind"),
        s["end"].alias("end"),
        origin.alias("origin"),
        F.array(F.coalesce(form, F.lit(-1)), listed, F.when(named, 1).otherwise(-1)).alias("votes"),
        F.array(
            F.floor(F.log2(F.length(match))).cast("int"),
            F.when(F.rlike(near, F.lit(r"[\x20\n]$")) | (near == ""), 0).when(F.rlike(near, F.lit("[a-z0-9]$")), 1).otherwise(2),
            F.when(F.rlike(after, F.lit(r"^[\x20\n.,;]?$")), 0).when(F.rlike(after, F.lit("[A-Za-z0-9]")), 1).otherwise(2),
            F.size(F.split(match, r"[\x20()-]")),
        ).alias("shape"),
    )


def candidates(text: Column) -> Column:
    """All candidate spans of a text, described, by start and then by kind."""
    strict = []
    guards = [F.contains(text, F.lit("@")), *[F.rlike(text, F.lit("[0-9]"))] * 3]
    for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE)):
        strict.append(F.when(guards[kind], regex_spans(text, pattern, kind)).otherwise(no_spans()))
    # short numbers are no evidence about cards or phones, so they are left out at once
    strict[2] = F.filter(strict[2], lambda s: F.length(digits(s["match"])).between(12, 19))
    loose = merged(
        [
            F.when(F.rlike(text, F.lit(r"(?i)[\[(]at[\])]")), regex_spans(text, LOOSE_EMAIL, 0)).otherwise(no_spans()),
            F.when(guards[3], regex_spans(text, LOOSE_PHONE, 3)).otherwise(no_spans()),
        ]
    )

    def origin(s: Column) -> Column:
        return F.when(_by_kind(s["kind"], [strict_check(k, s["match"]) for k in range(4)]), VALID).otherwise(FAILED)

    first = F.transform(merged(strict), lambda s: described(text, s, origin(s)))
    more = F.transform(loose, lambda s: described(text, s, LOOSE))
    return F.struct(first.alias("strict"), more.alias("loose"))


def _score(kind: Column, weights: dict[tuple[int, int, int], float], bias: dict[int, float], values: Column) -> Column:
    """Log odds: the kind's bias plus the weight of each (position, value) of ``values``."""
    table = F.create_map(*[F.lit(x) for (k, i, v), w in sorted(weights.items()) for x in (f"{k}:{i}:{v}", w)])
    keys = F.transform(values, lambda v, i: F.concat_ws(":", kind.cast("string"), i.cast("string"), v.cast("string")))
    start = _by_kind(kind, [F.lit(float(bias.get(k, 0.0))) for k in range(len(KINDS))])
    return F.aggregate(keys, start, lambda a, key: a + F.coalesce(F.try_element_at(table, key), F.lit(0.0)))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _soft_counts(rows: DataFrame, values: str, chance: Column) -> tuple[dict, dict]:
    """Weights and biases of a naive Bayes model from rows (kind, values, n) with a chance of being personal.

    At most a few hundred numbers come back: kinds times positions times values.
    """
    known = rows.select("kind", "n", F.posexplode(values).alias("i", "v"), chance.alias("p"))
    sums = (
        known.where("v >= 0")  # an abstention is no evidence
        .groupBy("kind", "i", "v")
        .agg(F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no"))
        .collect()
    )
    totals: dict[tuple[int, int], list[float]] = {}
    for r in sums:
        t = totals.setdefault((r["kind"], r["i"]), [0.0, 0.0, 0.0])
        t[0] += r["yes"]
        t[1] += r["no"]
        t[2] += 1
    weights, bias = {}, {}
    for r in sums:
        yes, no, n = totals[r["kind"], r["i"]]
        weights[r["kind"], r["i"], r["v"]] = math.log((r["yes"] + 1) / (yes + n + 1) / ((r["no"] + 1) / (no + n + 1)))
        bias[r["kind"]] = math.log((yes + 1) / (no + 1)) if r["i"] == 1 else bias.get(r["kind"], 0.0)
    return weights, bias


def vote_reliability(patterns: DataFrame, rounds: int = 6) -> tuple[dict, dict]:
    """Expectation-maximisation over (kind, votes, n), starting from the majority vote."""
    ayes = F.size(F.filter("votes", lambda v: v == 1))
    chance = (ayes + 0.5) / (F.size(F.filter("votes", lambda v: v >= 0)) + 1.0)
    weights, bias = _soft_counts(patterns, "votes", chance)
    for _ in range(rounds - 1):
        if not weights:
            break
        weights, bias = _soft_counts(patterns, "votes", _sigmoid(_score(F.col("kind"), weights, bias, F.col("votes"))))
    return weights, bias


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, personal_spans) for every row: strict valid spans plus the loose ones that the classifier accepts.

    Spans are ``struct<start, kind, end, score, valid>``, sorted by start and then by
    kind.  A null text counts as empty and has none.  Rows with equal texts get
    equal spans, and repeated keys are kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = stored(docs.select(F.col(key), candidates(body).alias("found")), "personal-candidates")
    spans = found.select(F.explode(F.concat("found.strict", "found.loose")).alias("s")).select("s.kind", "s.votes", "s.shape")
    groups = stored(spans.groupBy("kind", "votes", "shape").agg(F.count("*").cast("double").alias("n")), "vote-patterns")
    reliability, prior = vote_reliability(groups.groupBy("kind", "votes").agg(F.sum("n").alias("n")))
    if not reliability:  # no candidate at all
        return found.select(key, F.array().cast("array<struct<start:int,kind:int,end:int,score:double,valid:boolean>>").alias("personal_spans"))
    truth = _sigmoid(_score(F.col("kind"), reliability, prior, F.col("votes")))
    shape, bias = _soft_counts(groups.withColumn("values", F.concat("votes", "shape")), "values", truth)

    def judged(s: Column) -> Column:
        score = _sigmoid(_score(s["kind"], shape, bias, F.concat(s["votes"], s["shape"])))
        return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), score.alias("score"), (s["origin"] == VALID).alias("valid"))

    strict = F.filter("found.strict", lambda s: s["origin"] == VALID)
    loose = F.filter(
        "found.loose", lambda x: ~F.exists(strict, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    )
    kept = F.filter(F.transform(loose, judged), lambda s: s["score"] > 0.5)
    return found.select(key, F.array_sort(F.concat(F.transform(strict, judged), kept)).alias("personal_spans"))
