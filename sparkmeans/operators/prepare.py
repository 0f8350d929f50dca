"""Preparing tables for clustering: feature vectors, labels, ids and versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmeans.functions.cells import cell_reason, parse_float_cell
from sparkmeans.operators.kmeans import FEATURES


def feature_vector(columns: Sequence[str | Column], dtype: str = "float") -> Column:
    """array<float> of the given columns in order, each cast to float32."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.array(*[c.cast(dtype) for c in cols])


def parsed_vector(columns: Sequence[str]) -> Column:
    """array<float> of text cells parsed by the numeric-cell rules; bad cells are null."""
    return F.array(*[parse_float_cell(c) for c in columns])


def all_present(vec: Column) -> Column:
    """True when the array holds no null element."""
    return F.forall(vec, lambda v: v.isNotNull())


def select_features(df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The named columns in the given order, after any columns to keep."""
    missing = [c for c in list(keep) + list(feature_cols) if c not in df.columns]
    if missing:
        raise ValueError(f"no such column(s): {missing}")
    return df.select(*keep, *feature_cols)


def constant_label(df: DataFrame, label_col: str = "class", value: str = "0") -> DataFrame:
    """Every row gets the text label ``value``, replacing any label it had."""
    if label_col in df.columns:
        return df.withColumn(label_col, F.lit(value))
    return df.withColumn(label_col, F.lit(value))


def drop_label(df: DataFrame, label_col: str = "class") -> DataFrame:
    """All columns but the label: every remaining value column is a feature."""
    return df.drop(label_col)


def validation_table(df: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """(id, label) set aside before fitting, to compare with clusters after."""
    return df.select(id_col, label_col)


def positional(df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = (), after: Sequence[str] = ()) -> DataFrame:
    """Features renamed to _c0.._c{d-1}, the layout of the plotting and reporting views."""
    return df.select(*keep, *[F.col(c).alias(f"_c{i}") for i, c in enumerate(feature_cols)], *after)


def unpack(features: str | Column, names: Sequence[str]) -> list[Column]:
    """Columns named ``names`` from positions 0.. of an array column."""
    f = F.col(features) if isinstance(features, str) else features
    return [f.getItem(i).alias(n) for i, n in enumerate(names)]


def cell_quarantine(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """(id, column_name, raw_value, reason): one row per text cell that is not a number."""
    per_cell = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), cell_reason(F.col(c)).alias("reason"))
            for c in columns
        ]
    )
    return (
        df.select(id_col, F.inline(per_cell))
        .where(F.col("reason").isNotNull())
        .select(id_col, "column_name", "raw_value", "reason")
    )


def latest_versions(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, every column unchanged.

    A hash aggregate with a map-side partial step, so repeated keys are
    reduced before the shuffle. Ties in ``order_col`` must be identical rows;
    among them the struct order picks one deterministically.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in (*keys, order_col)]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])


def earliest_versions(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the row with the least ``order_col``, every column unchanged."""
    rest = [c for c in df.columns if c not in (key, order_col)]
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("__best")
    out = df.groupBy(key).agg(best)
    return out.select(*[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in df.columns])


def points_from(df: DataFrame, vector: Column, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``features``, for rows whose vector has no null element."""
    with_vec = df.select(*keep, vector.alias(FEATURES))
    return with_vec.where(all_present(F.col(FEATURES)))
