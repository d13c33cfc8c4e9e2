"""Unpivot feature columns to long format so that a single aggregation covers all features.

Features are identified by index until after aggregation, because hashing their names would double the cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wearlens.functions.columns import string_array_literal


def unpivot_features(
    df: DataFrame, id_exprs: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot features into ``feature_no`` and ``value`` rows, retaining ``id_exprs`` and dropping null values."""
    values = ", ".join(f"double({name})" for name in features)
    return df.selectExpr(
        *id_exprs, f"posexplode(array({values})) AS (feature_no, value)"
    ).filter("value IS NOT NULL")


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``feature_no`` index column with a ``feature`` name column."""
    named_df = df.withColumn(
        "feature_no", expr(f"{string_array_literal(features)}[feature_no]")
    )
    return named_df.withColumnRenamed("feature_no", "feature")
