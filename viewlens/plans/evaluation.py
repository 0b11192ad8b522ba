"""Evaluation jobs over saved prediction files (``scored_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import evaluation as ev
from viewlens.session import fresh_dir
from viewlens.sources import predictions
from viewlens.sources.tables import read_spread, read_table

RUN = ["run_id"]


def prediction_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    return predictions.parse_prediction_lines(read_spread(spark, folder, "scored_lines"))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_line_parse(spark, folder).select("run_id", "label", "prediction")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(_pairs(spark, folder), RUN)


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    metrics = ev.per_class_metrics(ev.confusion_matrix(_pairs(spark, folder), RUN), RUN)
    return metrics.select("run_id", "label", "precision", "recall", "f1")


def accuracy_error(spark: SparkSession, folder: str) -> DataFrame:
    return ev.accuracy_error(_pairs(spark, folder), RUN)


def confusion_matrix_square(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix_square(_pairs(spark, folder), RUN)


def most_confused_pairs(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    return ev.most_confused_pairs(ev.confusion_matrix(_pairs(spark, folder), RUN), RUN, top)


def macro_metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _pairs(spark, folder).checkpoint()
    metrics = ev.per_class_metrics(ev.confusion_matrix(pairs, RUN), RUN)
    return ev.macro_metrics(metrics, ev.accuracy_error(pairs, RUN), RUN)


def saved_prediction_evaluation(spark: SparkSession, folder: str,
                                output: str | None = None) -> DataFrame:
    """Whole evaluation job: per run and class, counts, metrics and the run's accuracy.

    Parsed pairs are checkpointed once and feed the unparsed-line counts,
    the confusion matrices (written per run under ``output/confusion``),
    and the metrics table (``output/metrics``).
    """
    output = output or fresh_dir(spark, "saved_prediction_evaluation")
    lines = read_spread(spark, folder, "scored_lines")
    pairs = predictions.parse_prediction_lines(lines).select("run_id", "label", "prediction").checkpoint()
    predictions.unparsed_counts(lines).write.mode("overwrite").parquet(f"{output}/unparsed")
    confusion = ev.confusion_matrix(pairs, RUN).checkpoint()
    confusion.write.mode("overwrite").partitionBy("run_id").parquet(f"{output}/confusion")
    metrics = ev.per_class_metrics(confusion, RUN)
    acc = ev.accuracy_error(pairs, RUN).select("run_id", "accuracy")
    table = (metrics.join(acc, "run_id")
             .select("run_id", "label", "n_label", "n_pred", "precision", "recall", "f1", "accuracy")
             .checkpoint())
    table.write.mode("overwrite").parquet(f"{output}/metrics")
    return table


_PAIRS_SQL = f"SELECT run_id, label, prediction FROM ({predictions.PREDICTION_LINE_PARSE_SQL})"

PREDICTION_LINE_PARSE_SQL = predictions.PREDICTION_LINE_PARSE_SQL

CONFUSION_MATRIX_SQL = ev.confusion_sql(_PAIRS_SQL)

PER_CLASS_METRICS_SQL = f"SELECT run_id, label, precision, recall, f1 FROM ({ev.metrics_sql(CONFUSION_MATRIX_SQL)})"

ACCURACY_ERROR_SQL = f"""
SELECT run_id, count(*) AS n, avg((label = prediction)::DOUBLE) AS accuracy,
       1 - avg((label = prediction)::DOUBLE) AS error
FROM ({_PAIRS_SQL}) GROUP BY run_id
"""

CONFUSION_MATRIX_SQUARE_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
c AS (SELECT DISTINCT run_id, label FROM p UNION SELECT DISTINCT run_id, prediction FROM p)
SELECT c.run_id, c.label,
  {", ".join(f"count(p.prediction) FILTER (WHERE p.prediction = {d}) AS p{d}" for d in range(10))},
  count(p.prediction) FILTER (WHERE p.prediction NOT IN (0,1,2,3,4,5,6,7,8,9)) AS p_other
FROM c LEFT JOIN p ON p.run_id = c.run_id AND p.label = c.label
GROUP BY c.run_id, c.label
"""

MOST_CONFUSED_PAIRS_SQL = f"""
SELECT run_id, rank, label, prediction, n FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, label, prediction) AS rank
  FROM ({CONFUSION_MATRIX_SQL}) WHERE label <> prediction AND n > 0)
WHERE rank <= 3
"""

MACRO_METRICS_SUMMARY_SQL = f"""
SELECT a.run_id, a.accuracy,
       round_even(avg(m.precision::DECIMAL(12,3)), 3)::DOUBLE AS macro_precision,
       round_even(avg(m.recall::DECIMAL(12,3)), 3)::DOUBLE AS macro_recall,
       round_even(avg(m.f1::DECIMAL(12,3)), 3)::DOUBLE AS macro_f1
FROM ({ACCURACY_ERROR_SQL}) a JOIN ({PER_CLASS_METRICS_SQL}) m USING (run_id)
GROUP BY a.run_id, a.accuracy
"""

SAVED_PREDICTION_EVALUATION_SQL = f"""
SELECT m.run_id, m.label, m.n_label, m.n_pred, m.precision, m.recall, m.f1, a.accuracy
FROM ({ev.metrics_sql(CONFUSION_MATRIX_SQL)}) m JOIN ({ACCURACY_ERROR_SQL}) a USING (run_id)
"""
