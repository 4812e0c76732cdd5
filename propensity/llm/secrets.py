"""Secret scanning with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams
that any match must contain.  Posting lists of those trigrams are intersected
to find candidate documents per rule, and only candidates are scanned with the
expression itself.  A rule without mandatory trigrams scans every document.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.spans import merged, no_spans, regex_spans
from propensity.llm.tables import free_name, stored

#: Most alternatives that one clause of a trigram query keeps apart.
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds spans; a span counts if ``keep`` (optional) matches it whole."""

    name: str
    pattern: str
    keep: str | None = None


#: The first three are the base rules; the rest are well-known credential formats.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12,}$""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_RULES = 3


def trigrams(string: str) -> set[str]:
    """Trigrams that cover a string end to end; those between them would rarely rule out more texts."""
    return {string[i : i + 3] for i in [*range(0, len(string) - 3, 3), len(string) - 3]}


def trigram_query(pattern: str) -> list[frozenset[frozenset[str]]]:
    """Clauses that every matching text satisfies, over lower-case trigrams.

    A clause is a set of alternatives and holds if all trigrams of one of them
    occur.  An empty list means that the rule has no mandatory trigram.
    """
    clauses: list[frozenset[frozenset[str]]] = []

    def close(strings: set[str]) -> set[str]:
        """End a run of known strings: it becomes a clause if each string has a trigram."""
        if strings and all(len(s) >= 3 for s in strings):
            clauses.append(frozenset(frozenset(trigrams(s)) for s in strings))
        return {""}

    def strings_of(items) -> set[str] | None:
        """Every string that ``items`` can match, or None if there are too many."""
        out = {""}
        for op, arg in items:
            if op is ops.LITERAL:
                part = {chr(arg).lower()}
            elif op is ops.IN and len(arg) <= 8 and all(o is ops.LITERAL for o, _ in arg):
                part = {chr(a).lower() for _, a in arg}
            elif op is ops.SUBPATTERN:
                part = strings_of(arg[-1])
            elif op is ops.BRANCH:
                parts = [strings_of(x) for x in arg[1]]
                part = None if None in parts else set().union(*parts)
            elif op is ops.MAX_REPEAT and arg[1] == 1:
                part = strings_of(arg[2])
                part = part if part is None or arg[0] == 1 else part | {""}
            else:
                return None
            if part is None or len(out) * len(part) > MAX_ALTERNATIVES:
                return None
            out = {a + b for a, b in product(out, part)}
        return out

    def walk(items) -> None:
        run = {""}
        for item in items:
            part = strings_of([item])
            if part is not None and len(run) * len(part) <= MAX_ALTERNATIVES and (part != {""}):
                if "" in part and all(len(s) >= 3 for s in run):
                    run = close(run)  # an optional part would only blur the known string
                else:
                    run = {a + b for a, b in product(run, part)}
                continue
            run = close(run)
            if item[0] is ops.SUBPATTERN:
                walk(item[1][-1])
            elif item[0] is ops.MAX_REPEAT and item[1][0] >= 1:
                walk(item[1][2])
        close(run)

    walk(parser.parse(pattern))
    return clauses


def candidates(docs: DataFrame, key: str, text: str, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(key, rules): the indexes of the rules whose trigram query the document satisfies.

    Rows with the same key count as one document, so each of them is a candidate.
    """
    query = [
        (r, c, a, gram, len(grams), len(clauses))
        for r, rule in enumerate(rules)
        for clauses in [trigram_query(rule.pattern)]
        for c, clause in enumerate(clauses)
        for a, grams in enumerate(sorted(clause, key=sorted))
        for gram in sorted(grams)
    ]
    if not query:
        return docs.select(key, F.array().cast("array<int>").alias("rules")).limit(0)
    spark = docs.sparkSession
    terms = spark.createDataFrame(query, "rule int, clause int, alternative int, gram string, grams int, clauses int")
    vocabulary = sorted({q[3] for q in query})
    low = docs.select(key, F.lower(text).alias("low"))
    postings = low.select(
        key,
        F.explode(
            F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in vocabulary]))
        ).alias("gram"),
    )
    full = (
        postings.join(F.broadcast(terms), "gram")  # a few rows per rule, whatever the data
        .groupBy(key, "rule", "clauses", "clause", "alternative", "grams")
        .agg(F.countDistinct("gram").alias("found"))
        .where(F.col("found") == F.col("grams"))
    )
    return (
        full.groupBy(key, "rule", "clauses")
        .agg(F.countDistinct("clause").alias("met"))
        .where(F.col("met") == F.col("clauses"))
        .groupBy(key)
        .agg(F.collect_set("rule").alias("rules"))
    )


def rule_spans(text: Column, rule: SecretRule, kind: int) -> Column:
    spans = regex_spans(text, rule.pattern, kind)
    return F.filter(spans, lambda s: F.rlike(s["match"], F.lit(rule.keep))) if rule.keep else spans


def with_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: tuple[SecretRule, ...] = RULES,
    out: str = "secret_spans",
) -> DataFrame:
    """Every row of ``docs`` with its spans in the new column ``out``, sorted by start, then by rule.

    Keys may repeat or be null.  A null text counts as empty and has no spans.
    Spans of one rule never overlap; spans of different rules may.
    """
    indexed = [i for i, r in enumerate(rules) if trigram_query(r.pattern)]
    body = F.coalesce(F.col(text), F.lit(""))
    found_key, chosen_rules = free_name(docs, "found_key"), free_name(docs, "chosen_rules")
    searched = docs.select(F.col(key).alias("key"), body.alias("body"))
    chosen = stored(candidates(searched, "key", "body", rules).toDF(found_key, chosen_rules), "secret-candidates")
    rows = docs.join(chosen, F.col(key).eqNullSafe(F.col(found_key)), "left")
    parts = [
        F.when(F.array_contains(chosen_rules, i), rule_spans(body, r, i)).otherwise(no_spans())
        if i in indexed
        else rule_spans(body, r, i)
        for i, r in enumerate(rules)
    ]
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], merged(parts).alias(out))


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """(key, secret_spans) for every row of ``docs``, as in ``with_secrets``."""
    return with_secrets(docs.select(key, text), key, text, rules).select(key, "secret_spans")


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans are replaced once."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(acc["out"], F.array(gap, F.lit(mask)))).otherwise(acc["out"]).alias("out"),
        )

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
