"""SQL fragments shared by the DuckDB statements that test the evaluation jobs."""

from __future__ import annotations


def counts_sql(source: str, by: str, t: str = "y_true", p: str = "y_pred") -> str:
    """SELECT producing ``by, tp, fp, fn, tn`` from ``source``."""
    return (
        f"SELECT {by}, "
        f"count(*) FILTER (WHERE {t} = 1 AND {p} = 1) AS tp, "
        f"count(*) FILTER (WHERE {t} = 0 AND {p} = 1) AS fp, "
        f"count(*) FILTER (WHERE {t} = 1 AND {p} = 0) AS fn, "
        f"count(*) FILTER (WHERE {t} = 0 AND {p} = 0) AS tn "
        f"FROM {source} GROUP BY {by}"
    )


#: Per-class quantities over a relation with columns tp, fp, fn, tn.
PER_CLASS_SQL = """
SELECT *,
  (tp + fp + fn + tn) AS n,
  (tp + fn) AS s1, (tn + fp) AS s0,
  CASE WHEN tp + fn + fp > 0 THEN 1.0 ELSE 0.0 END AS pr1,
  CASE WHEN tn + fp + fn > 0 THEN 1.0 ELSE 0.0 END AS pr0,
  CASE WHEN tp + fn > 0 THEN 1.0 ELSE 0.0 END AS tr1,
  CASE WHEN tn + fp > 0 THEN 1.0 ELSE 0.0 END AS tr0,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
  CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0.0 END AS f0
FROM {rel}
"""

#: Metric expressions over the columns of PER_CLASS_SQL.
METRIC_SQL = {
    "accuracy": "(tp + tn) / n",
    "balanced_accuracy": "(r0 * tr0 + r1 * tr1) / (tr0 + tr1)",
    "f1_weighted": "(f0 * s0 + f1 * s1) / n",
    "f1_macro": "(f0 * pr0 + f1 * pr1) / (pr0 + pr1)",
    "f1_micro": "(tp + tn) / n",
    "precision_weighted": "(p0 * s0 + p1 * s1) / n",
    "recall_weighted": "(r0 * s0 + r1 * s1) / n",
    "precision_macro": "(p0 * pr0 + p1 * pr1) / (pr0 + pr1)",
    "recall_macro": "(r0 * pr0 + r1 * pr1) / (pr0 + pr1)",
    "sensitivity": "r1",
    "specificity": "r0",
    "error_rate": "(fp + fn) / n",
    "pred_positive_rate": "(tp + fp) / n",
}
