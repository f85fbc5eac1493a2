"""Scoring DataFrames with a tree ensemble: margins, probabilities, predictions.

Small models become generated expressions (JVM, whole-stage codegen).  Larger
ones are evaluated by NumPy inside an Arrow UDF: Spark ships Arrow batches of the
feature columns only, and the model (bounded by its parameters) travels in the
function's closure.  Both add the trees in the same order and give the same
doubles.  No scoring path shuffles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.functions.links import argmax, sigmoid, softmax, threshold_argmax
from sylvan.operators.trees import EXPRESSION_SPLITS, TreeEnsemble, make_evaluator
from sylvan.session import file_bytes


def _arrow_margins(model: TreeEnsemble, n_values: int):
    evaluate = make_evaluator(model.packed())
    k = model.margins

    def margins(*cols: pa.Array) -> pa.Array:
        n = len(cols[0])
        x = np.empty((n, n_values), dtype=np.float64)
        for i, c in enumerate(cols):
            x[:, i] = c.to_numpy(zero_copy_only=False)
        m = evaluate(x).reshape(-1)
        offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(m, pa.float64()))

    return F.arrow_udf(margins, "array<double>")


def use_expressions(model: TreeEnsemble, method: str = "auto") -> bool:
    return method == "expression" or (method == "auto" and model.num_splits <= EXPRESSION_SPLITS)


# Bytes of input that make a scoring task worth its start.
TASK_BYTES = 64 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread the rows of a small table, so that Python-side scoring uses every core.

    A table counts as small by the number and size of the files it is read from; nothing is run to find
    out.  Larger tables are left as they are, and so are those that do not come from files.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    small = 0 < len(files) < want and file_bytes(df.sparkSession, files) < want * TASK_BYTES
    return df.repartition(want) if small else df


def margin_array(model: TreeEnsemble, values: list[Column], method: str = "auto") -> Column:
    """``array<double>`` of margins from double feature columns (NaN or NULL missing)."""
    if use_expressions(model, method):
        return F.array(*model.margin_columns(values))
    clean = [F.coalesce(v.cast("double"), F.lit(float("nan"))) for v in values]
    return _arrow_margins(model, len(values))(*clean)


def margins_frame(df: DataFrame, model: TreeEnsemble, values: list[Column], out: str = "margin", method: str = "auto") -> DataFrame:
    return df.withColumn(out, margin_array(model, values, method))


def prediction_columns(
    margin: Column,
    objective: str,
    num_class: int,
    raw_col: str | None = "rawPrediction",
    prob_col: str | None = "probability",
    pred_col: str | None = "prediction",
    thresholds: list[float] | None = None,
    output_margin: bool = False,
) -> dict[str, Column]:
    """Output columns from a margin array; a column with an empty or None name is left out.

    binary:logistic: rawPrediction [-m, m], probability [1-p, p], prediction p > 0.5
    (or the largest p_k / t_k with thresholds).  Softmax: rawPrediction the
    margins, probability their softmax, prediction the argmax (lowest on ties).
    Squared error: prediction m.  With ``output_margin`` the raw column holds the
    margin itself (a double for one margin).
    """
    out: dict[str, Column] = {}
    if objective == "reg:squarederror":
        m = margin.getItem(0)
        if output_margin and raw_col:
            out[raw_col] = m
        if pred_col:
            out[pred_col] = m
        return out
    if objective == "binary:logistic":
        m = margin.getItem(0)
        p = sigmoid(m)
        probs = [F.lit(1.0) - p, p]
        raw = m if output_margin else F.array(-m, m)
    else:
        ms = [margin.getItem(k) for k in range(num_class)]
        probs = softmax(ms)
        raw = margin
    if raw_col:
        out[raw_col] = raw
    if prob_col:
        out[prob_col] = F.array(*probs)
    if pred_col:
        out[pred_col] = threshold_argmax(probs, thresholds) if thresholds else argmax(probs)
    return out


def score(
    df: DataFrame,
    model: TreeEnsemble,
    values: list[Column],
    raw_col: str | None = "rawPrediction",
    prob_col: str | None = "probability",
    pred_col: str | None = "prediction",
    thresholds: list[float] | None = None,
    output_margin: bool = False,
    method: str = "auto",
) -> DataFrame:
    """Append the model's output columns to every row of ``df``."""
    if thresholds is not None and len(thresholds) != max(model.num_class, 2 if model.objective == "binary:logistic" else model.num_class):
        raise ValueError("thresholds must have one entry per class")
    tmp = "_margin"
    source = df if use_expressions(model, method) or df.isStreaming else spread(df)
    scored = source.withColumn(tmp, margin_array(model, values, method))
    cols = prediction_columns(F.col(tmp), model.objective, model.num_class, raw_col, prob_col, pred_col, thresholds, output_margin)
    return scored.withColumns(cols).drop(tmp)


# ----- arrays of vectors ---------------------------------------------------------


def nested_scorer(models: dict[int, tuple[TreeEnsemble, int]]):
    """An Arrow UDF ``(model_id, array of vectors) -> array<array<float>>``.

    Vectors are Spark ML storage structs (``type``, ``size``, ``indices``,
    ``values``; dense when type is 1, otherwise sparse with implied zeros) or
    plain ``array<double>``; NaN is missing.  ``models`` maps a model id to its
    ensemble and feature count.  Element i of the output is the prediction for
    element i of the input (the positive-class probability, the class
    probabilities, or the regression value, as 32-bit floats).  An empty array
    gives [], a NULL array NULL, a NULL element NULL.  The input's list offsets
    are reused; nothing is regrouped or joined.
    """
    specs = {int(mid): (make_evaluator(m.packed()), int(nf), m.objective) for mid, (m, nf) in models.items()}
    width = max([nf for _, nf, _ in specs.values()] + [1])

    def link(objective, m):
        if objective == "binary:logistic":
            return 1.0 / (1.0 + np.exp(-m[:, :1]))
        if objective.startswith("multi:"):
            z = np.exp(m - m.max(axis=1, keepdims=True))
            return z / z.sum(axis=1, keepdims=True)
        return m[:, :1]

    def lengths(arr):
        return pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)

    def flat_values(arr):
        return pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64)

    def densify(inner, n_el):
        """Matrix (elements x width), NaN-padded, of the element vectors."""
        x = np.full((n_el, width), np.nan)
        if n_el == 0:
            return x
        if pa.types.is_struct(inner.type):
            kind = pc.fill_null(inner.field("type"), 1).to_numpy(zero_copy_only=False).astype(np.int64)
            size = pc.fill_null(inner.field("size"), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            vals_arr, idx_arr = inner.field("values"), inner.field("indices")
            v_len = lengths(vals_arr)
            vals = flat_values(vals_arr)
            v_el = np.repeat(np.arange(n_el), v_len)
            v_pos = np.arange(len(vals)) - np.repeat(np.cumsum(v_len) - v_len, v_len)
            sparse = kind[v_el] != 1
            i_len = lengths(idx_arr)
            idx = pc.list_flatten(idx_arr).to_numpy(zero_copy_only=False).astype(np.int64) if len(idx_arr) else np.zeros(0, np.int64)
            i_el = np.repeat(np.arange(n_el), i_len)
            i_pos = np.arange(len(idx)) - np.repeat(np.cumsum(i_len) - i_len, i_len)
            # Sparse vectors: zeros up to their size, then stored values at their indices.
            cols = np.arange(width)[None, :]
            zero = (kind[:, None] != 1) & (cols < size[:, None])
            x[zero] = 0.0
            dense_keep = (~sparse) & (v_pos < width)
            x[v_el[dense_keep], v_pos[dense_keep]] = vals[dense_keep]
            pair_ok = i_pos < v_len[i_el]
            target = idx[pair_ok]
            src_el = i_el[pair_ok]
            src_val = vals[(np.cumsum(v_len) - v_len)[src_el] + i_pos[pair_ok]]
            ok = (kind[src_el] != 1) & (target >= 0) & (target < width)
            x[src_el[ok], target[ok]] = src_val[ok]
        else:
            el_len = lengths(inner)
            vals = flat_values(inner)
            eid = np.repeat(np.arange(n_el), el_len)
            pos = np.arange(len(vals)) - np.repeat(np.cumsum(el_len) - el_len, el_len)
            keep = pos < width
            x[eid[keep], pos[keep]] = vals[keep]
        return x

    def predict(model_id: pa.Array, arrays: pa.Array) -> pa.Array:
        n = len(arrays)
        mids = model_id.to_numpy(zero_copy_only=False)
        lens = lengths(arrays)
        outer_null = arrays.is_null().to_numpy(zero_copy_only=False)
        parent = np.repeat(np.arange(n), lens)
        inner = pc.list_flatten(arrays)
        n_el = len(inner)
        el_null = inner.is_null().to_numpy(zero_copy_only=False) if n_el else np.zeros(0, dtype=bool)
        x = densify(inner, n_el)
        el_model = mids[parent] if n_el else np.zeros(0, dtype=np.int64)
        out_len = np.zeros(n_el, dtype=np.int64)
        result = np.zeros((n_el, 3), dtype=np.float64)
        for mid in (np.unique(el_model[~el_null]) if n_el else []):
            if int(mid) not in specs:
                raise ValueError(f"no model with id {int(mid)}")
            evaluate, nf, objective = specs[int(mid)]
            idx = np.nonzero((el_model == mid) & ~el_null)[0]
            probs = link(objective, evaluate(x[idx, :nf]))
            if probs.shape[1] > result.shape[1]:
                grown = np.zeros((n_el, probs.shape[1]))
                grown[:, : result.shape[1]] = result
                result = grown
            result[idx, : probs.shape[1]] = probs
            out_len[idx] = probs.shape[1]
        flat = result[np.arange(result.shape[1])[None, :] < out_len[:, None]].astype(np.float32)
        inner_offsets = pa.array(np.concatenate([[0], np.cumsum(out_len)]).astype(np.int32))
        inner_out = pa.ListArray.from_arrays(inner_offsets, pa.array(flat, pa.float32()), mask=pa.array(el_null))
        outer_offsets = pa.array(np.concatenate([[0], np.cumsum(lens)]).astype(np.int32))
        return pa.ListArray.from_arrays(outer_offsets, inner_out, mask=pa.array(outer_null))

    return F.arrow_udf(predict, "array<array<float>>")


def margins_of(df: DataFrame, model: TreeEnsemble, values: list[Column], out: str = "margin") -> DataFrame:
    """``df`` with the model's first margin appended as a double column."""
    return df.withColumn(out, F.get(margin_array(model, values), F.lit(0)))
