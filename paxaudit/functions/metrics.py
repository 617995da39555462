"""Binary classification metrics as Column expressions over confusion counts.

Every metric here is a formula over the four counts ``tp, fp, fn, tn`` (class 1 positive), so a
metric report is always one partial/final hash aggregate followed by a projection: nothing is
materialized per row and the same formulas serve group-wise, threshold-wise and
resample-wise reports.

Conventions:

* per class k: precision, recall and F1 = 2 tp_k / (2 tp_k + fp_k + fn_k); a zero denominator
  gives 0;
* macro averages cover only the classes present in the truth or in the predictions;
* weighted averages weight by true support;
* balanced accuracy averages recall over the classes present in the truth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def count_columns(y_true: str | Column = "y_true", y_pred: str | Column = "y_pred") -> list[Column]:
    """Aggregate expressions for ``tp, fp, fn, tn``; use inside ``groupBy().agg``."""
    t = F.col(y_true) if isinstance(y_true, str) else y_true
    p = F.col(y_pred) if isinstance(y_pred, str) else y_pred
    return [
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
    ]


def metric_columns(
    tp: Column | str = "tp", fp: Column | str = "fp", fn: Column | str = "fn", tn: Column | str = "tn"
) -> dict[str, Column]:
    """All metric expressions over count columns, keyed by metric name."""
    tp, fp, fn, tn = (F.col(c) if isinstance(c, str) else c for c in (tp, fp, fn, tn))
    n = tp + fp + fn + tn
    support1 = tp + fn
    support0 = tn + fp
    present1 = F.when(tp + fn + fp > 0, 1.0).otherwise(0.0)
    present0 = F.when(tn + fp + fn > 0, 1.0).otherwise(0.0)
    in_truth1 = F.when(support1 > 0, 1.0).otherwise(0.0)
    in_truth0 = F.when(support0 > 0, 1.0).otherwise(0.0)

    precision1 = safe_ratio(tp, tp + fp)
    recall1 = safe_ratio(tp, tp + fn)
    f1_1 = safe_ratio(2 * tp, 2 * tp + fp + fn)
    precision0 = safe_ratio(tn, tn + fn)
    recall0 = safe_ratio(tn, tn + fp)
    f1_0 = safe_ratio(2 * tn, 2 * tn + fn + fp)

    def macro(m0: Column, m1: Column) -> Column:
        return safe_ratio(m0 * present0 + m1 * present1, present0 + present1)

    def weighted(m0: Column, m1: Column) -> Column:
        return safe_ratio(m0 * support0 + m1 * support1, n)

    accuracy = safe_ratio(tp + tn, n)
    return {
        "n": n,
        "accuracy": accuracy,
        "balanced_accuracy": safe_ratio(recall0 * in_truth0 + recall1 * in_truth1, in_truth0 + in_truth1),
        "f1_weighted": weighted(f1_0, f1_1),
        "f1_macro": macro(f1_0, f1_1),
        "f1_micro": accuracy,
        "precision_weighted": weighted(precision0, precision1),
        "recall_weighted": weighted(recall0, recall1),
        "precision_macro": macro(precision0, precision1),
        "recall_macro": macro(recall0, recall1),
        "sensitivity": recall1,
        "specificity": recall0,
        "precision_0": precision0,
        "recall_0": recall0,
        "f1_0": f1_0,
        "precision_1": precision1,
        "recall_1": recall1,
        "f1_1": f1_1,
        "support_0": support0,
        "support_1": support1,
        "present_0": present0,
        "present_1": present1,
        "error_rate": safe_ratio(fp + fn, n),
        "pred_positive_rate": safe_ratio(tp + fp, n),
        "true_positive_share": safe_ratio(support1, n),
    }


#: The six scores recorded for every cross-validation candidate and fold.
CV_METRICS = ("accuracy", "balanced_accuracy", "f1_macro", "f1_weighted", "precision_macro", "recall_macro")


def macro_f1_local(y_true, y_pred) -> float:
    """Macro F1 of two small in-task numpy arrays, with the same conventions as above."""
    import numpy as np

    yt = np.asarray(y_true)
    yp = np.asarray(y_pred)
    tp = float(np.sum((yt == 1) & (yp == 1)))
    fp = float(np.sum((yt == 0) & (yp == 1)))
    fn = float(np.sum((yt == 1) & (yp == 0)))
    tn = float(np.sum((yt == 0) & (yp == 0)))
    scores = []
    if tp + fn + fp > 0:
        scores.append(2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0)
    if tn + fp + fn > 0:
        scores.append(2 * tn / (2 * tn + fn + fp) if (2 * tn + fn + fp) else 0.0)
    return float(sum(scores) / len(scores)) if scores else 0.0
