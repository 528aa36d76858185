"""Near-duplicate embeddings by cosine, found with spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.components import connected_components
from tierflow.llm.tables import settled

#: A filter direction joins one code vector for each block of dimensions.
BLOCKS = 4
#: There are about 16 filters for each vector, so that a filter holds as many in a large table as in a
#: small one, and most hold a single one; a block has at least this many code vectors.
LEAST_CODES = 16
#: A random vector passes this many filters on average: those whose product with it is high enough ...
MEAN_FILTERS = 22
#: ... and at least this many of its nearest ones.
LEAST_FILTERS = 28
#: Rows of one filter that are compared with each other at once.
BLOCK_ROWS = 2_000
#: Rows that one task compares, over all its filters.
TASK_ROWS = 40_000
#: Sums over half the blocks that are held in memory at once.
HELD_SUMS = 1 << 21


def codes_for(vectors: int) -> int:
    """Code vectors of a block that give about 16 filters for each of ``vectors``."""
    return max(LEAST_CODES, math.ceil((16 * vectors) ** (1 / BLOCKS)))


def filter_codes(dimensions: int, codes: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation, and the unit code vectors of each block of rotated dimensions."""
    rng = np.random.default_rng(seed)
    width = -(-dimensions // BLOCKS)
    rotation = np.linalg.qr(rng.standard_normal((width * BLOCKS, width * BLOCKS)))[0][:dimensions]
    codes = rng.standard_normal((BLOCKS, codes, width))
    return rotation, codes / np.linalg.norm(codes, axis=2, keepdims=True) / np.sqrt(BLOCKS)


def filters_of(unit: np.ndarray, rotation: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    """For each unit vector, the numbers of all filters that it passes, ascending.

    The products with the first and the second half of the blocks are listed once; only first
    halves that can still reach the cap are combined with second ones.
    """
    at_once = max(1, HELD_SUMS // codes.shape[1] ** (BLOCKS // 2))
    return [found for at in range(0, len(unit), at_once) for found in _filters_of(unit[at : at + at_once], rotation, codes)]


def _filters_of(unit: np.ndarray, rotation: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    turned = (unit @ rotation).reshape(len(unit), BLOCKS, -1)
    scores = np.einsum("nbw,bcw->nbc", turned, codes)
    half = BLOCKS // 2
    first, second = _sums(scores[:, :half]), _sums(scores[:, half:])
    # A random vector's products are nearly normal, with this standard deviation.
    cap = NormalDist().inv_cdf(1 - MEAN_FILTERS / codes.shape[1] ** BLOCKS) / np.sqrt(rotation.shape[1])
    found = []
    for a, b in zip(first, second):
        rows = np.flatnonzero(a >= cap - b.max())
        hits = np.nonzero(a[rows, None] + b >= cap)
        numbers = rows[hits[0]] * len(b) + hits[1]
        if len(numbers) < LEAST_FILTERS:
            best_a, best_b = np.argsort(-a)[:LEAST_FILTERS], np.argsort(-b)[:LEAST_FILTERS]
            order = np.argsort(-(a[best_a, None] + b[best_b]), axis=None)[:LEAST_FILTERS]
            numbers = best_a[order // LEAST_FILTERS] * len(b) + best_b[order % LEAST_FILTERS]
        found.append(np.sort(numbers))
    return found


def _sums(scores: np.ndarray) -> np.ndarray:
    total = scores[:, 0]
    for k in range(1, scores.shape[1]):
        total = (total[:, :, None] + scores[:, k, None, :]).reshape(len(scores), -1)
    return total


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link when their labels and lengths are equal and their cosine, in double precision,
    is at least ``min_cosine``.  Candidates are the vectors that pass a common filter, and every
    candidate pair is verified.  A vector, label or id that is null, a zero vector, and one with
    null or non-finite components link with nothing and keep their own id as component.

    Equal vectors are compared once and counted as often as they come.  A filter that very
    many vectors pass is compared block by block in separate tasks.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    nan = float("nan")
    sound = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    classes = settled(usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    compared = settled(_compared(classes, min_cosine))
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("node").alias("a"), F.col("least").alias("b")))
    results = (
        classes.join(counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = usable.join(results, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def _compared(classes: DataFrame, min_cosine: float) -> DataFrame:
    """(node, links, least): links found in one block, and the least node it hangs together with there."""
    codes = codes_for(classes.count())

    def passing(arrivals: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _filtered(arrivals, codes)

    filtered = settled(classes.mapInPandas(passing, "node long, label string, vector array<double>, copies long, filters array<long>"))
    members = filtered.select("*", F.explode("filters").alias("filter"))
    sizes = members.groupBy("label", "filter").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = max(1, filtered.select(F.sum(F.size("filters"))).first()[0] or 0) // TASK_ROWS + 1
    # In a filter of n blocks, each row goes to the n pairs of blocks that hold its own.
    dealt = (
        members.join(sizes.select("label", "filter", blocks.alias("blocks")), ["label", "filter"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("other", "blocks")
        .withColumn("task", F.pmod(F.xxhash64("label", "filter", "low", "high"), F.lit(tasks)))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows.groupby(["label", "filter", "low", "high"], sort=False)
        found = [_links(group, min_cosine) for _, group in groups if len(group) > 1]
        return pd.concat(found) if found else pd.DataFrame({"node": [], "links": [], "least": []}, dtype="int64")

    return dealt.groupBy("task").applyInPandas(compare, "node long, links long, least long")


def _filtered(arrivals: Iterator[pd.DataFrame], codes: int) -> Iterator[pd.DataFrame]:
    for rows in arrivals:
        for width, same in rows.groupby(rows["vector"].str.len()):
            unit = np.stack(same["vector"].to_numpy()).astype(np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps squares within range
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            filters = filters_of(unit, *filter_codes(width, codes))
            yield same.assign(label=same["label"].astype(str) + f"/{width}", vector=list(unit), filters=filters)


def _links(group: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within one filter (or between two of its blocks) that no earlier filter shows."""
    unit = np.stack(group["vector"].to_numpy())
    near = unit @ unit.T >= min_cosine
    np.fill_diagonal(near, False)
    own = group["own"].to_numpy()
    if (low := group["low"].iloc[0]) != (high := group["high"].iloc[0]):
        near &= (own[:, None] == low) & (own == high) | (own[:, None] == high) & (own == low)
    linked = near.any(axis=1)
    group, near = group[linked], near[np.ix_(linked, linked)]
    nodes = group["node"].to_numpy()
    least = nodes.copy()
    while len(nodes) and (least != (lower := np.minimum(least, np.where(near, least, np.iinfo(np.int64).max).min(axis=1)))).any():
        least = lower
    filters, current = group["filters"].to_numpy(), group["filter"].iloc[0] if len(group) else 0
    earlier = [own[own < current] for own in filters]
    numbers = {f: k for k, f in enumerate(set().union(*map(set, earlier)))}
    passes = np.zeros((len(nodes), len(numbers)), np.float32)
    for i, own in enumerate(earlier):
        passes[i, [numbers[f] for f in own]] = 1
    first = near & (passes @ passes.T == 0)
    return pd.DataFrame({"node": nodes, "links": first @ group["copies"].to_numpy(), "least": least})
