"""What each quality filter removes, alone and in every order of a chain of filters.

A document's failures form a pattern with one bit for each filter, and how many documents have
each pattern tells all there is to know.  The filters applied so far are a state, and applying
one more is an edge to the next state.  What an edge removes is the same for every order that
runs along it, so all orders are read from the few edges instead of filtering once for each.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import settled, whole_text


def orders_through(filters: int) -> dict[tuple[int, int], int]:
    """How many orders of all filters run along each edge (state, next filter).

    Counts the paths that reach every state from the start and those that leave it for the end.
    """
    edges = [(state, f) for state in range(1 << filters) for f in range(filters) if not state >> f & 1]
    reaching, leaving = [1] + [0] * ((1 << filters) - 1), [0] * ((1 << filters) - 1) + [1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state, f in edges}


def failure_patterns(
    docs: DataFrame, labels: DataFrame, checks: list[Column], id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """(part, pattern, n, good, toxic): how many documents of each part fail which filters.

    ``checks`` says whether the column ``text`` fails each filter; one more filter, the last,
    fails every document whose whole text another one with a smaller id has.  Of rows with equal
    texts and ids one passes it.  ``labels`` has the columns ``quality`` and ``toxic``; a document
    counts as good or toxic if any of its labels says so.  A null text is empty, a null part is
    the part named by the empty string.
    """
    pattern = reduce(Column.__add__, (F.when(fails, 1 << f).otherwise(0) for f, fails in enumerate(checks)), F.lit(0))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), whole_text(text_col).alias("text"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    rows = settled(
        texts.select("id", "part", pattern.alias("pattern"), F.unhex(F.sha2("text", 256)).alias("digest"))
        .join(marks, "id", "left")
        .fillna(0, ["good", "toxic"])
    )
    # A text's copies fail the same checks, so it is enough to find the first of each text.
    first = rows.groupBy("digest").agg(F.min(F.struct("id", "part", "pattern", "good", "toxic")).alias("first")).select("first.*")
    repeated = F.col("pattern") + (1 << len(checks))
    return (
        rows.select("part", repeated.alias("pattern"), F.lit(1).alias("n"), "good", "toxic")
        .union(first.select("part", repeated, F.lit(-1), -F.col("good"), -F.col("toxic")))
        .union(first.select("part", "pattern", F.lit(1), "good", "toxic"))
        .groupBy("part", "pattern")
        .agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    )


def audit(patterns: DataFrame, names: str) -> DataFrame:
    """What every step of every order of the filters ``names`` (a letter each) does to each part.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley) for ``patterns`` as :func:`failure_patterns` gives them.  ``redundant``
    are documents that fail the step's filter but went before, ``unique_fails`` those that fail no
    other filter, and ``shapley`` is what the filter removes in all orders together.  Without
    documents there are no parts and no rows.
    """
    n, through = len(names), orders_through(len(names))
    runs = [
        (sum(1 << f for f in order[:k]) * n + order[k], "".join(names[f] for f in order), k + 1)
        for order in permutations(range(n))
        for k in range(n)
    ]
    edges = [(state * n + f, state, 1 << f, weight) for (state, f), weight in through.items()]
    spark = patterns.sparkSession
    edge = F.explode(F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(e, ("edge", "state", "filter", "orders")))) for e in edges)))
    stays, fails = F.expr("pattern & state = 0"), F.expr("pattern & filter != 0")
    total = lambda what, where: F.coalesce(F.sum(F.when(where, F.col(what))), F.lit(0))
    counted = (
        patterns.select("*", edge.alias("e"))
        .select("part", "pattern", "n", "good", "toxic", "e.*")
        .groupBy("part", "edge", "filter", "orders")
        .agg(
            total("n", stays & ~fails).alias("kept"),
            total("n", stays & fails).alias("removed"),
            total("n", ~stays & fails).alias("redundant"),
            total("n", F.expr("pattern = filter")).alias("unique_fails"),
            total("good", stays & fails).alias("good_lost"),
            total("toxic", stays & fails).alias("toxic_lost"),
        )
    )
    shares = counted.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = spark.createDataFrame(runs, "edge int, filter_order string, step int")
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return counted.join(shares, ["part", "filter"]).join(F.broadcast(steps), "edge").select("part", "filter_order", "step", *counts)
