"""Mix sources of documents to target sizes by pivotal rounding.

A source's target size gives each of its documents an expected number of
copies, which is rarely whole.  Whole copies are taken at once.  What is left
of every document is rounded in pairs: words move at random from one document
to the other until one of them is taken wholly or not at all, and the other
meets the next one.  No transfer changes the words that the source takes in
all, nor the expected words of any document.  Each group of documents leaves
one open document; these meet again in a tree of groups, until a source has
one left, of which a part is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.tables import stored
from propensity.operators.ordering import asc, global_positions, running_sums

WORD = r"[^\x20\x09-\x0D]+"
#: Transfers count in so many parts of a word, as whole numbers, so no word is lost to rounding.
PARTS = 1024
#: Documents that meet in one group of the tree.
FAN_IN = 64
#: Rows that one expansion of a repeated document yields at most.
CHUNK = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...], source: str = "source") -> DataFrame:
    """(source, weight): the weights of ``cycle`` in turn, for the distinct sources by code point, null last."""
    names = sources.select(F.col(source).alias("source"), F.col(source).isNull().alias("nameless")).distinct()
    ranked = global_positions(names, [asc("nameless"), asc("source")], rank_col="place")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.get(weights, ((F.col("place") - 1) % len(cycle)).cast("int")).alias("weight"))


def source_targets(sized: DataFrame, weights: DataFrame, share: float, most_copies: int) -> DataFrame:
    """(source, source_size, target) for a table of (source, size, copies).

    The targets share ``share`` of all words by weight.  None is above
    ``most_copies`` times the source's size; what is cut there goes to the
    other sources by weight.  A source without a positive weight gets 0.
    """
    sizes = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    named = weights.select(F.col("source").alias("weighed"), "weight")
    sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("weighed")), "left").drop("weighed")
    sizes = stored(
        sizes.select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")),
        "source-sizes",
    )
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    limit = (F.col("source_size") * most_copies).cast("double")
    sharing = sizes.where("weight > 0").withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    ranked = running_sums(sharing, [asc("full_at"), asc("source")], ["limit", "weight"])
    # words per weight if all sources that fill up earlier take their limit
    before = F.lit(total) - F.col("cum_limit") + F.col("limit")
    level = before / (F.col("total_weight") - F.col("cum_weight") + F.col("weight"))
    per_weight = ranked.agg(F.max(F.when(level < F.col("full_at"), level))).first()[0]
    target = F.when(F.col("weight") > 0, limit if per_weight is None else F.least(limit, F.col("weight") * per_weight))
    return sizes.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _rounded(items: Column) -> Column:
    """Pivotal rounding of an array of items (id, size, parts, ...): the settled items, then the open one."""

    def meet(state: Column, other: Column) -> Column:
        one = state["open"]
        room = F.struct(
            F.least(one["size"] * PARTS - one["parts"], other["parts"]).alias("gain"),
            F.least(one["parts"], other["size"] * PARTS - other["parts"]).alias("loss"),
            (F.pmod(F.xxhash64(F.lit("transfer"), one["id"], other["id"], one["parts"]), F.lit(1 << 30)) / (1 << 30)).alias("draw"),
        )
        moved = _let(room, lambda r: F.when(r["draw"] * (r["gain"] + r["loss"]) < r["loss"], r["gain"]).otherwise(-r["loss"]))
        after = _let(
            moved,
            lambda m: F.struct(
                one.withField("parts", one["parts"] + m).alias("one"), other.withField("parts", other["parts"] - m).alias("other")
            ),
        )

        def settle(pair: Column) -> Column:
            whole = (pair["one"]["parts"] == 0) | (pair["one"]["parts"] == pair["one"]["size"] * PARTS)
            return F.struct(
                F.when(whole, pair["other"]).otherwise(pair["one"]).alias("open"),
                F.array_append(state["settled"], F.when(whole, pair["one"]).otherwise(pair["other"])).alias("settled"),
            )

        return _let(after, settle)

    first = F.struct(F.get(items, F.lit(0)).alias("open"), F.slice(items, 1, 0).alias("settled"))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), first, meet)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most_copies: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """(key, size, source_size, target, taken) for every row: the words of it that the mix takes.

    ``weights`` holds (source, weight); null is a source like any other.  A
    source's taken words add up to its target but for rounding to a whole word.
    All documents but one per source are taken as whole copies.  The result
    depends on the rows alone, not on their order or partitions.  Texts that
    are null or have no word take 0 words.  Repeated rows share their copies evenly.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sized = stored(rows.groupBy("key", "source", "size").agg(F.count("*").alias("copies")), "sized-documents")
    targets = stored(source_targets(sized, weights, share, most_copies), "source-targets")
    named = targets.withColumnRenamed("source", "named")
    wanted = sized.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    expected = F.col("target") / F.greatest("source_size", F.lit(1)) * F.col("size") * F.col("copies") * PARTS
    wanted = wanted.withColumn("all_parts", F.round(expected).cast("long"))
    unit = F.greatest(F.col("size"), F.lit(1)) * PARTS
    wanted = wanted.withColumn("whole", F.floor(F.col("all_parts") / unit)).withColumn("parts", F.col("all_parts") % unit)

    fields = ["id", "size", "parts", "key", "copies", "whole"]
    same = ["source", "source_size", "target"]
    partial = wanted.where("parts > 0").withColumn("id", F.xxhash64("key", "source", "size"))
    counts = partial.groupBy("source").agg(F.ceil(F.count("*") / FAN_IN).alias("groups"))
    counts = stored(counts.withColumnRenamed("source", "named"), "mix-groups")
    groups = counts.agg(F.max("groups")).first()[0] or 0
    open_items = partial.join(counts, F.col("source").eqNullSafe(F.col("named")))
    open_items = open_items.withColumn("team", F.pmod("id", "groups")).select(*same, "team", *fields)
    settled = [wanted.where("parts = 0").select(*same, "key", "size", "copies", "whole", "parts")]
    while groups:
        gathered = open_items.groupBy(*same, "team").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("items"))
        met = gathered.select(*same, "team", _rounded(F.col("items")).alias("met"))
        marked = F.array_append(
            F.transform("met.settled", lambda x: F.struct(x.alias("item"), F.lit(False).alias("open"))),
            F.struct(F.col("met.open").alias("item"), F.lit(True).alias("open")),
        )
        level = stored(met.select(*same, "team", F.inline(marked)).select(*same, "team", "item.*", "open"), "mix-level")
        settled.append(level.where("not open").select(settled[0].columns))
        open_items = level.where("open").withColumn("team", F.floor(F.col("team") / FAN_IN)).select(*same, "team", *fields)
        groups = 0 if groups == 1 else -(-groups // FAN_IN)
        if not groups:
            settled.append(open_items.select(settled[0].columns))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)

    # copies are dealt to the rows that repeat a document; the words of a part follow the last copy
    out = out.withColumn("whole", F.col("whole") + F.floor(F.col("parts") / unit)).withColumn("parts", F.col("parts") % unit)
    zero, step = F.lit(0).cast("long"), F.lit(CHUNK).cast("long")
    out = out.withColumn("chunk", F.explode(F.sequence(zero, F.col("copies") - 1, step)))
    out = out.withColumn("row", F.explode(F.sequence("chunk", F.least(F.col("chunk") + CHUNK, F.col("copies")) - 1)))
    extra = F.col("whole") % F.col("copies")
    taken = (F.floor(F.col("whole") / F.col("copies")) + (F.col("row") < extra).cast("long")) * F.col("size")
    part = F.when(F.col("row") == extra, F.round(F.col("parts") / PARTS)).otherwise(0)
    return out.select(F.col("key").alias(key), "size", "source_size", "target", (taken + part).cast("long").alias("taken"))
