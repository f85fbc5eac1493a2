"""Histogram cut points per feature, and binning by them.

Exact cuts: with N non-missing values of a feature (repeats counted, or weighted)
sorted ascending, the values at ranks ceil(j*N/max_bin) for j = 1..max_bin-1,
duplicates removed.  They are found from value counts and running totals in a
global order (see ``ordering``), so no task ever sees all values of a feature.
For 32-bit floats two counts give the same cuts at less cost (``float_cuts``).

Approximate cuts use Spark's quantile sketch with a relative error bound.  With
weights, every task condenses its values to a weighted summary, and the cuts are
exact quantiles of all summaries together.

A value's bin is the number of cuts at or below it, so ``bin <= k`` is the same
as ``value < cut_k``; a missing value has no bin.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.functions.vectors import is_missing
from sylvan.operators.ordering import running_totals


def _long_values(df: DataFrame, features: dict[str, Column], weight: Column | None) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), expr.cast("double").alias("value")) for name, expr in features.items()])
    w = weight if weight is not None else F.lit(1).cast("bigint")
    return (
        df.select(F.explode(entries).alias("e"), w.alias("w"))
        .select("e.feature", "e.value", "w")
        .where(~is_missing(F.col("value")))
    )


def exact_cuts(
    df: DataFrame,
    features: dict[str, Column],
    max_bin: int = 16,
    weight: Column | None = None,
) -> DataFrame:
    """``(feature, cut_index, cut)`` exact quantile cuts, ascending and distinct."""
    return _cuts_of_counts(_long_values(df, features, weight).groupBy("feature", "value").agg(F.sum("w").alias("cnt")), max_bin)


def _cuts_of_counts(counts: DataFrame, max_bin: int) -> DataFrame:
    """Exact cuts from each feature's distinct values and their counts or weights ``cnt``."""
    ranked = running_totals(counts, "feature", ["value"], {"cum": F.col("cnt")})
    totals = counts.groupBy("feature").agg(F.sum("cnt").alias("n"))
    # A value covers ranks (cum - cnt, cum]; it is a cut if some target rank
    # ceil(j*N/max_bin), 1 <= j < max_bin, falls in that range.
    lo = F.floor(F.lit(max_bin) * (F.col("cum") - F.col("cnt")).cast("double") / F.col("n").cast("double")) + 1
    hi = F.floor(F.lit(max_bin) * F.col("cum").cast("double") / F.col("n").cast("double"))
    cuts = (
        ranked.join(F.broadcast(totals), "feature")
        .where(F.greatest(lo, F.lit(1)) <= F.least(hi, F.lit(max_bin - 1)))
        .select("feature", F.col("value").alias("cut"))
    )
    # At most max_bin - 1 cuts per feature remain, so this window is small.
    order = Window.partitionBy("feature").orderBy("cut")
    return cuts.select("feature", (F.row_number().over(order) - 1).cast("int").alias("cut_index"), "cut")


def approx_cuts(df: DataFrame, features: dict[str, Column], max_bin: int = 16, eps: float = 0.03, weight: Column | None = None) -> DataFrame:
    """``(feature, cut_index, cut)`` within ``eps * N`` in rank, or ``eps`` of the whole weight.

    Every cut is a value of the feature; duplicates are removed.  Rows with a NULL, NaN or
    non-positive weight do not count.
    """
    if weight is not None:
        summary = weighted_summary(_long_values(df, features, weight.cast("double")), eps)
        return _cuts_of_counts(summary.groupBy("feature", "value").agg(F.sum("w").alias("cnt")), max_bin)
    accuracy = max(10_000, int(math.ceil(4.0 / eps)))
    probs = [j / max_bin for j in range(1, max_bin)]
    long = _long_values(df, features, None)
    per_feature = long.groupBy("feature").agg(F.percentile_approx("value", probs, accuracy).alias("qs"))
    cuts = per_feature.select("feature", F.explode(F.array_distinct("qs")).alias("cut")).distinct()
    order = Window.partitionBy("feature").orderBy("cut")
    return cuts.select("feature", (F.row_number().over(order) - 1).cast("int").alias("cut_index"), "cut")


# Values that a task sorts and condenses at a time.
SUMMARY_ROWS = 1 << 18


def float_cuts(df: DataFrame, names: list[str], max_bin: int = 16, weight: Column | None = None) -> dict[str, list[float]]:
    """The exact cuts of 32-bit float columns, as those of ``exact_cuts``, from two counts instead of a global order.

    Read as whole numbers, floats keep their order.  The first count goes by their upper 16 bits and finds the group of
    neighbouring values that holds each cut; the second counts single values, in those groups alone.  So no more than a
    bounded number of counts per feature is shuffled, however many different values there are.  ``weight`` is a whole
    number of up to 2**40.
    """
    weighted = weight is not None
    rows = df.select(*names, *([weight.cast("long").alias("w")] if weighted else []))

    def counts(groups: dict[int, dict[int, list[int]]] | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _chunks(batches):
                w = part["w"].fill_null(0).to_numpy() if weighted else None
                for f, name in enumerate(names):
                    values = part[name].to_numpy()
                    used = ~np.isnan(values)
                    codes = _ordered_codes(values[used])
                    yield _counted_codes(f, codes, w[used] if weighted else None, None if groups is None else sorted(groups[f]))

        return rows.mapInArrow(run, CODE_COUNTS).groupBy("f", "code").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))

    def find_groups(part: pa.Table) -> pa.Table:
        codes, running = _running(part)
        wanted = [-(-j * running[-1] // max_bin) for j in range(1, max_bin)] if running[-1] > 0 else []
        at = np.searchsorted(running, wanted).astype(int)
        rest = [w - (running[i - 1] if i else 0) for w, i in zip(wanted, at)]
        return _code_table(part, codes[at], rest)

    groups: dict[int, dict[int, list[int]]] = {f: {} for f in range(len(names))}
    for r in counts(None).groupBy("f").applyInArrow(find_groups, CODE_COUNTS).toArrow().to_pylist():
        groups[r["f"]].setdefault(r["code"], []).append((r["high"] << HALF) + r["low"])

    def find_values(part: pa.Table) -> pa.Table:
        codes, running = _running(part)
        cuts = set()
        for group, wanted in groups[part["f"][0].as_py()].items():
            start = np.searchsorted(codes, group << 16)
            before = running[start - 1] if start else 0
            cuts |= {int(codes[np.searchsorted(running, before + w)]) for w in wanted}
        return _code_table(part, sorted(cuts), [0] * len(cuts))

    cuts: dict[str, list[float]] = {n: [] for n in names}
    for r in counts(groups).groupBy("f").applyInArrow(find_values, CODE_COUNTS).orderBy("f", "code").toArrow().to_pylist():
        cuts[names[r["f"]]].append(_float_of(r["code"]))
    return cuts


# Counts or weights of codes, as ``high * 2**HALF + low``.
CODE_COUNTS = "f int, code long, high long, low long"
HALF = 20


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task, some together."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= SUMMARY_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _ordered_codes(values: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**32 in the order of the floats; both zeros have the same."""
    bits = (values + np.float32(0)).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))


def _float_of(code: int) -> float:
    bits = code ^ (1 << 31) if code >> 31 else ~code & 0xFFFFFFFF
    return float(np.array([bits], np.uint32).view(np.float32)[0])


def _counted_codes(f: int, codes: np.ndarray, w: np.ndarray | None, groups: list[int] | None) -> pa.RecordBatch:
    """Counts or weights by upper half of the codes, or by whole code in the given ``groups`` of upper halves."""
    cells = (codes >> 16).astype(np.int64)
    if groups is not None:
        place = np.full(1 << 16, -1, np.int64)
        place[groups] = np.arange(len(groups))
        cells = place[cells]
        within = cells >= 0
        cells, w = (cells[within] << 16) + (codes[within] & 0xFFFF), w[within] if w is not None else None
    if w is None:
        low = np.bincount(cells)
        high = np.zeros_like(low)
    else:
        high, low = (np.bincount(cells, half).astype(np.int64) for half in (w >> HALF, w & (2**HALF - 1)))
    found = np.flatnonzero(high + low)
    high, low = high[found], low[found]
    if groups:
        found = (np.array(groups)[found >> 16] << 16) + (found & 0xFFFF)
    columns = [pa.array(np.full(len(found), f, np.int32)), *(pa.array(c.astype(np.int64)) for c in (found, high, low))]
    return pa.RecordBatch.from_arrays(columns, ["f", "code", "high", "low"])


def _running(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """One feature's codes in order, and the running totals of their counts as Python's unbounded integers."""
    part = part.sort_by("code")
    whole = part["high"].to_numpy().astype(object) * 2**HALF + part["low"].to_numpy().astype(object)
    return part["code"].to_numpy(), np.cumsum(whole)


def _code_table(part: pa.Table, codes, counts: list[int]) -> pa.Table:
    f = part["f"][0].as_py()
    rows = [(f, int(c), n >> HALF, n & (2**HALF - 1)) for c, n in zip(codes, counts)]
    names = ["f", "code", "high", "low"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds))})


def weighted_summary(values: DataFrame, eps: float) -> DataFrame:
    """Condense ``(feature, value, w)`` rows: sums of weight over runs of neighbouring values.

    A run of several values weighs at most ``eps / 2`` of those it was cut from, and its weight moves to
    its last value.  Summaries of any parts of the rows add up to one of them all, with the same bound.
    """

    def condense(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        names = rows["feature"].combine_chunks().dictionary_encode()
        code, value, w = names.indices.to_numpy(), rows["value"].to_numpy(), rows["w"].to_numpy()
        order = np.lexsort((value, code))
        code, value, w = code[order], value[order], w[order]
        running = np.cumsum(w)
        total = np.bincount(code, w)
        before = np.concatenate(([0.0], np.cumsum(total)[:-1]))
        # Runs end where the running weight passes a multiple of the step, and with each feature.
        step = (running - before[code]) // (total[code] * eps / 2)
        last = np.concatenate(((step[1:] != step[:-1]) | (code[1:] != code[:-1]), [True]))
        # A value that passes a step alone does not take up the run before it.
        last[:-1] |= last[1:]
        ends = np.flatnonzero(last)
        sums = np.add.reduceat(w, np.concatenate(([0], ends[:-1] + 1)))
        return pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(code[ends])), pa.array(value[ends]), pa.array(sums)], ["feature", "value", "w"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= SUMMARY_ROWS:
                yield condense(held)
                held, n = [], 0
        if n:
            yield condense(held)

    return values.where("w > 0 AND NOT isnan(w)").mapInArrow(run, "feature string, value double, w double")


def collect_cuts(cuts: DataFrame, names: list[str]) -> dict[str, list[float]]:
    """Cuts per feature on the driver; at most ``max_bin - 1`` per feature."""
    out: dict[str, list[float]] = {n: [] for n in names}
    for r in cuts.orderBy("feature", "cut_index").collect():
        out[r["feature"]].append(float(r["cut"]))
    return out


def bin_expr(x: Column, cuts: list[float], as_float: bool = False) -> Column:
    """Number of cuts at or below ``x``; NULL when ``x`` is missing."""
    expr = F.lit(len(cuts))
    for k in range(len(cuts) - 1, -1, -1):
        c = F.lit(cuts[k]).cast("float") if as_float else F.lit(cuts[k])
        expr = F.when(x < c, F.lit(k)).otherwise(expr)
    return F.when(is_missing(x), F.lit(None).cast("int")).otherwise(expr.cast("int"))
