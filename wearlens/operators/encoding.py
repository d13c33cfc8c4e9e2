"""Label encoding of machine types, fitted from the data, for models trained on sorted-label codes.

Sorting gives H=0, L=1, M=2, unlike the fixed codes L=0, M=1, H=2. These models also looked up the overstrain
limit by code, so the limits were assigned in that order. Scoring with them must reproduce the same encoding.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from wearlens.domain import OVERSTRAIN_LIMITS
from wearlens.functions.columns import finite_or_null, lookup
from wearlens.operators.ordered import running_sums


def fit_type_codes(readings_df: DataFrame) -> DataFrame:
    """Map each distinct ``machine_type`` to ``fitted_code``, its 0-based index in code point order."""
    types_df = (
        readings_df.select("machine_type")
        .dropna()
        .distinct()
        .withColumn("types", lit(1))
    )
    ranked_df = running_sums(types_df, [], ["machine_type"], ["types"])
    return ranked_df.selectExpr("machine_type", "int(types_running - 1) AS fitted_code")


def apply_type_codes(readings_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add ``fitted_code`` (null for unmapped types) and the overstrain limit and risk derived from it.

    Pass the mapping as a stored table so that Spark knows its size and broadcasts it only if it is small.
    """
    limit = lookup("fitted_code", dict(enumerate(OVERSTRAIN_LIMITS.values())))
    risk = coalesce(
        finite_or_null("tool_wear_min") * finite_or_null("torque_nm") / limit, lit(0.0)
    )
    return readings_df.join(codes_df, "machine_type", "left").withColumns(
        {"osf_threshold": limit, "osf_risk": risk}
    )
