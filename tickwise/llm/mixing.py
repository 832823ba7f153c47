"""Mix document sources to target weights without sorting documents.

Every document has a fixed hash.  Per source, words are summed by the leading
bits of that hash; running totals over these few sums show in which bucket the
source's budget ends.  Only documents of that bucket are summed again, by the
next bits, until a single hash value remains.  The mix is then a plain filter:
documents below the threshold are taken once more than the others.  Smaller
budgets give lower thresholds, so a smaller mix is a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import store

LEVEL_BITS = 10
LEVELS = 6
PLACE_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls 0x09 to 0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: int) -> DataFrame:
    """Add ``target`` to a (source, source_size) table.

    Sources in code-point order, null last, take ``weights`` in turn, starting
    over when they run out.  Together the targets make ``share`` times all
    words.  No target exceeds ``most_repeats`` times its source; what a capped
    source cannot use goes to the others by weight.  Sources fill up in the
    order of their size per weight.  Along that order, the words per weight left
    for the rest rise until nobody else is capped, so their maximum is the one to use.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    room = F.col("source_size") * F.lit(float(most_repeats))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "turn")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sizes.withColumn("turn", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               F.pmod(F.col("turn") - 1, F.lit(len(weights))).cast("int") + 1))
            .withColumn("room", room)
            .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
            .withColumn("level", level)
            .withColumn("target", F.least("room", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole rounds over all its documents, and the hash bound below which they count once more."""
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    ends = store(targets.select("source", "source_size", "target", rounds.alias("rounds"),
                                (F.col("target") - rounds * F.col("source_size")).alias("budget"),
                                F.lit(0).cast("long").alias("bound")), "mix_bounds")
    for level in range(1, LEVELS + 1):
        bucket = F.shiftrightunsigned("place", PLACE_BITS - LEVEL_BITS * level)
        edge = ends.select(F.col("source").alias("edge_source"), "bound")
        inside = sized.join(edge, F.col("source").eqNullSafe(F.col("edge_source"))
                            & (F.shiftrightunsigned(bucket, LEVEL_BITS) == F.col("bound")))
        sums = inside.groupBy("edge_source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("edge_source").orderBy("bucket")
        sums = sums.withColumn("before", F.sum("words").over(running) - F.col("words"))
        crossing = F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("before") + F.col("words") > F.col("budget"))
        first = F.min(F.struct("bucket", "before", "words"))
        found = (ends.join(sums, crossing, "left").groupBy("source", "source_size", "target", "rounds", "budget", "bound")
                 .agg(first.alias("first")))
        whole = (F.col("first.words") / 2 <= F.col("budget") - F.col("first.before")) if level == LEVELS else F.lit(False)
        ends = store(found.select(
            "source", "source_size", "target", "rounds",
            (F.col("budget") - F.coalesce("first.before", F.lit(0))).alias("budget"),
            F.coalesce(F.col("first.bucket") + whole.cast("int"), F.shiftleft(F.col("bound") + 1, LEVEL_BITS)).alias("bound")),
            "mix_bounds")
    return ends


def _place(id_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_column), 64 - PLACE_BITS)


def plan_mix(documents: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix as one row per source: its words, its target, and which documents count how often."""
    sized = store(documents.select(F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
                                   _place(id_column).alias("place")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return _thresholds(sized, source_targets(sizes, list(weights), share, most_repeats))


def take_mix(documents: DataFrame, plan: DataFrame, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Return (row, repeats, source_size, target): every document as a struct, and how often the planned mix takes it."""
    ends = plan.select(F.col("source").alias("end_source"), "source_size", "target", "rounds", "bound")
    rows = documents.select(F.struct("*").alias("row"), F.col(source_column).alias("row_source"), _place(id_column).alias("place"))
    repeats = F.col("rounds") + (F.col("place") < F.col("bound")).cast("int")
    return rows.join(ends, F.col("row_source").eqNullSafe(F.col("end_source"))).select(
        "row", repeats.cast("int").alias("repeats"), "source_size", "target")


def mix_sources(documents: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Return (doc_id, source, size, source_size, target, repeats, taken) for every row.

    ``size`` counts words, ``repeats`` tells how often the mix takes the
    document and ``taken`` is their product.  Each source's taken words differ
    from its target by at most half of one document.  A null text has size 0; a
    null source is a source of its own.  Rows with the same id share their
    hash, so the mix takes or leaves them together.  Other columns are ignored.
    """
    plan = plan_mix(documents, weights, share, most_repeats, id_column, text_column, source_column)
    sized = documents.select(F.col(id_column), F.col(source_column), word_count(F.col(text_column)).alias("size"))
    taken = take_mix(sized, plan, id_column, source_column)
    return taken.select(f"row.{id_column}", f"row.{source_column}", "row.size", "source_size", "target", "repeats",
                        (F.col("row.size") * F.col("repeats")).alias("taken"))
