"""The clustering sources: their features as stored, and a check of all of them before a long fit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.operators.checks import profile_features
from sparkmeans.operators.kmeans import FEATURES
from sparkmeans.operators.prepare import feature_vector, parsed_vector
from sparkmeans.plans import catalog, encounters, flowers, shapes
from sparkmeans.sources.tables import read_table


def source_features(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, int | None]]:
    """Per source all its rows as (features), unusable ones included, and the number of feature columns.

    Text cells that are no numbers are null in their vector. Encounters are taken in their current
    version. Stored vectors have no fixed number of features.
    """
    columns = {
        "shape_points": (parsed_vector(shapes.COORDS), len(shapes.COORDS)),
        "flower_samples": (feature_vector(flowers.MEASURES), len(flowers.MEASURES)),
        "encounters": (parsed_vector(encounters.FEATURE_COLUMNS), len(encounters.FEATURE_COLUMNS)),
        "part": (feature_vector(catalog.PART_FEATURES), len(catalog.PART_FEATURES)),
        "embeddings": (F.col("embedding").cast("array<float>"), None),
        "lineitem": (feature_vector(catalog.LINE_FEATURES), len(catalog.LINE_FEATURES)),
    }
    found = {}
    for name, (vector, width) in columns.items():
        rows = read_table(spark, root, name)
        if name == "encounters":
            rows = encounters.current_versions(rows, encounters.FEATURE_COLUMNS)
        found[name] = rows.select(vector.alias(FEATURES)), width
    return found


def check_sources_before_fit(spark: SparkSession, root: str) -> DataFrame:
    """One row per clustering source: rows, missing, non-finite and usable ones, vector lengths and the problem, if any.

    A fit on a source with a problem stops before its first update and names both.
    """
    profiles = [
        profile_features(rows, width=width).select(F.lit(name).alias("source"), "*")
        for name, (rows, width) in source_features(spark, root).items()
    ]
    return reduce(DataFrame.unionByName, profiles)


# --- reference SQL (DuckDB) --------------------------------------------------


def _profile_sql(source: str, table: str, vector: str, width: int | None) -> str:
    lengths = [f"CAST({width} AS INTEGER)"] * 2 if width else ["CAST(min(len(f)) AS INTEGER)", "CAST(max(len(f)) AS INTEGER)"]
    missing = "f IS NULL OR len(list_filter(f, lambda v: v IS NULL)) > 0"
    broken = "len(list_filter(f, lambda v: NOT isfinite(v))) > 0"
    return f"""
SELECT '{source}' AS source, count(*) AS n_rows,
       count(*) FILTER ({missing}) AS n_missing,
       count(*) FILTER (NOT ({missing}) AND {broken}) AS n_nonfinite,
       count(*) FILTER (NOT ({missing}) AND NOT ({broken})) AS n_usable,
       {lengths[0]} AS min_length, {lengths[1]} AS max_length
FROM (SELECT {vector} AS f FROM {table})"""


_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)"


def _cells_sql(columns: tuple[str, ...]) -> str:
    cells = (f"CASE WHEN regexp_full_match(trim({c}), '{_NUMBER}') THEN TRY_CAST(trim({c}) AS FLOAT) END" for c in columns)
    return f"[{', '.join(cells)}]"


def _columns_sql(columns: tuple[str, ...]) -> str:
    return f"[{', '.join(f'CAST({c} AS FLOAT)' for c in columns)}]"


_CURRENT = "(SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY recorded_at DESC) = 1)"
_PROFILES = " UNION ALL ".join(
    [
        _profile_sql("shape_points", "shape_points", _cells_sql(shapes.COORDS), 2),
        _profile_sql("flower_samples", "flower_samples", _columns_sql(flowers.MEASURES), 4),
        _profile_sql("encounters", _CURRENT, _cells_sql(encounters.FEATURE_COLUMNS), 8),
        _profile_sql("part", "part", _columns_sql(catalog.PART_FEATURES), 2),
        _profile_sql("embeddings", "embeddings", "embedding", None),
        _profile_sql("lineitem", "lineitem", _columns_sql(catalog.LINE_FEATURES), 4),
    ]
)
CHECK_SOURCES_BEFORE_FIT_SQL = f"""
SELECT *, CASE WHEN n_rows = 0 THEN 'empty' WHEN min_length < max_length THEN 'uneven'
               WHEN n_usable = 0 THEN 'nothing usable' END AS problem
FROM ({_PROFILES})
"""
