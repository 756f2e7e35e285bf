"""Mixes sources to target weights by entropy balancing.

Each source has a target number of words.  Among all document rates that reach
the targets, entropy balancing takes those closest to the given base rates (in
relative entropy, per word).  They are the base rates tilted exponentially,
``rate = base * exp(tilt of the source)``, up to ``most_copies``.  The tilts
solve a convex dual problem, found by Newton steps over sums that Spark
aggregates.  Rates are then rounded into whole copies.  Where that leaves a
source off its target, because a few long documents make up much of it, the
copies of its largest groups of documents are chosen anew: of all choices that
come closest, the one that changes the fewest words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lineage import stored


WORD = r"[^\x20\x09-\x0D]+"
#: Groups of documents by id within a source, which take their extra copies together; this bounds the rows sorted for a source.
DRAWS = 1 << 12
NO_SHIFT = -DRAWS - 1
#: So many of a source's groups may have their copies changed, if rounding misses the target by more than this share.
FREE_GROUPS = 64
NEAR = 1e-3
#: Sums of words that are told apart when choosing.
_SUMS = 1 << 11
NEWTON_STEPS = 40
CLOSE = 1e-9


def count_words(text: Column) -> Column:
    """Words between spaces and control characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_targets(sizes: DataFrame, weights: list[float], most_copies: int) -> DataFrame:
    """Targets that share the total of ``sizes(source, source_size)`` by weight.

    The sources, in order, take the weights in turn.  A target stops at
    ``most_copies`` times its source's size, and the others share the excess
    by weight until none is above its limit.  The windows run over one row
    per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("source")) - 1, F.lit(len(weights))) + 1
    all_rows = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    rows = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("total", F.sum("source_size").over(all_rows).cast("double"))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), zero))
        .withColumn("weight_left", F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), zero))
        .withColumn("full", F.col("limit") * F.col("weight_left") <= F.col("left") * F.col("weight"))
    )
    spent = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(zero)).over(all_rows)
    sharing = F.sum(F.when(F.col("full"), zero).otherwise(F.col("weight"))).over(all_rows)
    target = F.when(F.col("full"), F.col("limit")).otherwise((F.col("total") - spent) * F.col("weight") / sharing)
    return rows.select("source", "source_size", target.alias("target"))


def tilts(cells: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """``(source, source_size, target, tilt)``: the dual solution, by Newton steps on all sources at once.

    ``cells(source, base, words)`` holds each source's words by base rate.
    The dual separates by source, so its Hessian is diagonal and one
    aggregation gives the next step of every source.
    """
    most = F.lit(float(most_copies))
    state = stored(targets.withColumn("tilt", F.lit(0.0)))
    for _ in range(NEWTON_STEPS):
        rate = F.col("base") * F.exp("tilt")
        sums = (
            state.join(cells, "source")
            .groupBy(*state.columns)
            .agg(
                F.sum(F.col("words") * F.least(rate, most)).alias("taken"),
                F.sum(F.when(rate < most, F.col("words") * rate).otherwise(0.0)).alias("slope"),
            )
        )
        miss = F.col("target") - F.col("taken")
        step = F.when(F.col("slope") > 0, F.greatest(F.lit(-2.0), F.least(F.lit(2.0), miss / F.col("slope")))).otherwise(F.signum(miss))
        close = F.abs(miss) <= CLOSE * F.col("target")
        moved = stored(sums.select(*targets.columns, (F.col("tilt") + F.when(close, 0.0).otherwise(step)).alias("tilt"), close.alias("close")))
        state = moved.drop("close")
        if moved.where("NOT close").isEmpty():
            break
    return state


def closest_changes(words: np.ndarray, least: np.ndarray, most: np.ndarray, missing: float) -> np.ndarray:
    """How many copies more (or less) of each group make up for ``missing`` words as closely as possible.

    A group may change by ``least`` to ``most`` copies.  Groups are added one
    by one to a table of reachable sums; of sums that nearly agree, it keeps the
    one that changes the fewest words.
    """
    low = int((words * least).sum())
    step = max(1.0, (int((words * most).sum()) - low + 1) / _SUMS)
    sums, costs = np.zeros(1), np.zeros(1)
    trail = []
    for w, a, b in zip(words.tolist(), least.tolist(), most.tolist()):
        changes = np.arange(a, b + 1)
        reached = np.add.outer(changes * w, sums).reshape(-1)
        cost = np.add.outer(np.abs(changes) * w, costs).reshape(-1)
        order = np.lexsort((cost, np.floor((reached - low) / step)))
        place = np.floor((reached[order] - low) / step)
        kept = order[np.flatnonzero(np.diff(place, prepend=-1))]
        trail.append((changes[kept // len(sums)], kept % len(sums)))
        sums, costs = reached[kept], cost[kept]
    at = np.lexsort((costs, np.abs(sums - missing)))[0]
    out = np.zeros(len(words), np.int64)
    for k in range(len(words) - 1, -1, -1):
        changes, before = trail[k]
        out[k], at = changes[at], before[at]
    return out


def _changes(groups: pd.DataFrame) -> pd.DataFrame:
    """Of one source: the groups whose copies change, and by how much."""
    missing, target = groups["missed"].iloc[0], groups["target"].iloc[0]
    free = groups[groups["above"].notna() & (groups["more"] > 0)].sort_values(["more", "above"], ascending=[False, True])[:FREE_GROUPS]
    changed = np.zeros(len(free), np.int64)
    if abs(missing) > NEAR * target:
        changed = closest_changes(free["more"].to_numpy(np.int64), free["least"].to_numpy(np.int64), free["most"].to_numpy(np.int64), missing)
    found = changed != 0
    return pd.DataFrame({"source": groups["source"].iloc[:1], "places": [free["above"].to_numpy(np.int64)[found]], "changes": [changed[found]]})


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    *,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most_copies: int = 3,
    base_rate: Column | None = None,
) -> DataFrame:
    """All rows and columns of ``docs`` with ``copies``, how often the mix takes the document.

    Also adds ``size`` (words), ``source_size`` and ``target`` (words of the
    source, and how many of them the mix should take).  ``base_rate`` (above
    0) prefers some documents within their source; by default all are alike.
    Sources sorted by code point take the weights in turn; NULL is a source
    of its own, the last.  A document without words adds none, whatever its
    copies.  Columns of ``docs`` with the names above are replaced.  Copies
    depend on ids, so reruns agree, and repeated rows get the same number.
    """
    source = F.coalesce(F.concat(F.lit("0"), F.col(f"`{source_column}`").cast("string")), F.lit("1"))  # NULL sorts last
    draw = F.pmod(F.xxhash64(F.col(f"`{id_column}`"), F.lit("copies")), F.lit(DRAWS))
    base = F.lit(1.0) if base_rate is None else base_rate.cast("double")
    sized = (
        docs.drop("size", "source_size", "target", "copies")
        .withColumn("size", count_words(F.col(f"`{text_column}`")))
        .withColumns({"__source": source, "__draw": draw, "__base": base})
    )
    sums = stored(
        sized.groupBy(F.col("__source").alias("source"), F.col("__draw").alias("draw"), F.col("__base").alias("base")).agg(F.sum("size").alias("words"))
    )
    cells = stored(sums.groupBy("source", "base").agg(F.sum("words").alias("words")))
    targets = word_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), list(weights), most_copies)
    plan = tilts(cells, targets, most_copies)

    # A rate is a whole part and a rest.  Documents whose draw lies less than the source's shift above
    # that rest get one copy more.  The shift is the one that brings the words closest to the target.
    def rounding(base: str, draw: str, tilt: str) -> tuple[Column, Column]:
        rate = F.least(F.col(base) * F.exp(tilt), F.lit(float(most_copies)))
        whole = F.floor(rate + 1e-7)
        above = F.when(whole < most_copies, F.col(draw) - F.floor((rate - whole) * DRAWS))
        return whole, above

    whole, above = rounding("base", "draw", "tilt")
    steps = (
        sums.join(plan, "source")
        .groupBy("source", "target", above.alias("above"))
        .agg(F.sum(F.col("words") * whole).alias("sure"), F.sum("words").alias("more"), F.min(whole).alias("fewest"), F.max(whole).alias("highest"))
    )
    steps = stored(steps)
    last = F.coalesce("above", F.lit(NO_SHIFT))
    sure = F.sum("sure").over(Window.partitionBy("source"))
    so_far = F.sum(F.when(F.col("above").isNotNull(), F.col("more")).otherwise(0)).over(Window.partitionBy("source").orderBy(last))
    missed = F.col("target") - sure - so_far
    tried = steps.select("source", last.alias("shift"), missed.alias("missed"))
    tried = tried.unionByName(steps.groupBy("source", "target").agg(F.sum("sure").alias("s")).select("source", F.lit(NO_SHIFT).alias("shift"), (F.col("target") - F.col("s")).alias("missed")))
    shifts = tried.groupBy("source").agg(F.min_by(F.struct("shift", "missed"), F.struct(F.abs("missed"), "shift")).alias("best")).select("source", "best.*")

    # What is still missing is made up for by a few groups.  A source has one row for each draw at most.
    taken = (F.col("above") <= F.col("shift")).cast("int")
    groups = steps.join(shifts, "source").select(
        "source", "target", "missed", "above", F.col("more").cast("long").alias("more"), (-F.col("fewest") - taken).alias("least"), (most_copies - F.col("highest") - taken).alias("most")
    )
    changes = groups.groupBy("source").applyInPandas(_changes, "source string, places array<long>, changes array<long>")
    changes = changes.select("source", F.map_from_arrays("places", "changes").alias("__changes"))
    plan = plan.join(shifts.select("source", F.col("shift").alias("__shift")), "source").join(changes, "source")
    plan = stored(plan.withColumnsRenamed({"source": "__source", "tilt": "__tilt"}))

    whole, above = rounding("__base", "__draw", "__tilt")
    more = F.coalesce((above <= F.col("__shift")).cast("int"), F.lit(0))
    change = F.coalesce(F.try_element_at("__changes", above.cast("long")), F.lit(0))
    copies = (whole + more + change).cast("int")
    return sized.join(plan, "__source").withColumn("copies", copies).drop("__source", "__draw", "__base", "__shift", "__changes", "__tilt")
