"""Feature preparation: deduplicate raw readings, impute missing values and create the train/test split."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wearlens import domain
from wearlens.domain import CONTINUOUS_FEATURES, FEATURES, LABEL, MACHINE_TYPES, SENSORS
from wearlens.errors import InputError, require_columns
from wearlens.functions.columns import double_literal
from wearlens.functions.sensors import is_labelled, with_features
from wearlens.operators.quantiles import Histograms
from wearlens.operators.split import Holdout, stratified_holdout, key_prefix
from wearlens.runtime import materialize, releasing_shuffles, run_concurrently
from wearlens.sources.tables import deduplicate

log = logging.getLogger(__name__)

_TABLE_COLUMNS = ("reading_id", "machine_type", *FEATURES, LABEL)


@dataclass(frozen=True)
class FeatureProfile:
    """Row count, class sizes, missing-value counts and fill values for a set of readings."""

    readings: int
    class_sizes: Sequence[int]
    missing: Mapping[str, int]
    fill_values: Mapping[str, float]

    def check(self) -> None:
        """Raise on empty input, warn about too few rows or classes, and log imputation counts."""
        if self.readings == 0:
            raise InputError("There are no readings")
        if self.readings < domain.MIN_STABLE_ROWS:
            log.warning(
                "Only %d readings: results are unstable and fit for trials only",
                self.readings,
            )
        elif self.readings < domain.MIN_ADEQUATE_ROWS:
            log.warning(
                "Only %d readings; %d are recommended",
                self.readings,
                domain.MIN_ADEQUATE_ROWS,
            )
        if not all(self.class_sizes):
            log.warning(
                "Fewer than two classes occur: %d non-failures, %d failures",
                *self.class_sizes,
            )
        for name in FEATURES:
            log.info(
                "Filled %d values of %s with %s",
                self.missing[name],
                name,
                self.fill_values[name],
            )


def build_unimputed_features(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated readings with their machine type, ``extra_cols`` and ten unimputed features."""
    columns = ("reading_id", "machine_type", *SENSORS, *extra_cols)
    require_columns(readings, columns)
    return with_features(deduplicate(readings, *columns))


def profile_features(unimputed_df: DataFrame) -> FeatureProfile:
    """Count readings and missing values, and compute the fill values for imputation.

    The type code uses its mode (the lowest on ties) and every other feature uses its exact median.
    Features with no values default to 0.
    """
    histograms = Histograms(unimputed_df, (*FEATURES, LABEL))
    # The overstrain risk is never missing, so its count equals the row count.
    row_count = histograms.count("osf_risk")
    medians = histograms.quantiles([0.5])
    type_code_mode = max(
        range(len(MACHINE_TYPES)), key=lambda code: histograms.count("type_code", code)
    )
    return FeatureProfile(
        readings=row_count,
        class_sizes=[histograms.count(LABEL, label) for label in (0, 1)],
        missing={name: row_count - histograms.count(name) for name in FEATURES},
        fill_values={"type_code": type_code_mode}
        | {name: medians.get(name, [0.0])[0] for name in CONTINUOUS_FEATURES},
    )


def impute_features(
    unimputed_df: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Impute each feature independently. Derived features are not recomputed from imputed sensor values."""
    literals = {name: double_literal(fill_values[name]) for name in CONTINUOUS_FEATURES}
    literals["type_code"] = int(fill_values["type_code"])
    return unimputed_df.withColumns(
        {name: expr(f"coalesce({name}, {literals[name]})") for name in FEATURES}
    )


class FeatureSet:
    """Model features built from readings. Statistics are computed lazily and cached.

    Deduplication is the only shuffle. Its result is materialized, so the passes for the medians,
    the split and the job itself only scan the columns they need.
    Missing values are imputed with ``fill_values`` (e.g. from a saved model), computed from the readings by default.
    The ``key_prefix`` for each purpose in ``splits`` is also materialized, so later passes avoid rehashing every id.
    """

    def __init__(
        self,
        readings: DataFrame,
        extra_cols: Sequence[str] = (),
        fill_values: Mapping[str, float] | None = None,
        splits: Sequence[str] = (),
    ):
        columns = ("reading_id", "machine_type", *SENSORS, LABEL, *extra_cols)
        require_columns(readings, columns)
        self.spark = readings.sparkSession
        self._given_fill_values = fill_values
        deduplicated_df = deduplicate(readings, *columns).select(
            "*", *map(key_prefix, splits)
        )
        with releasing_shuffles(self.spark):
            self.unfilled = with_features(materialize(deduplicated_df))

    @cached_property
    def profile(self) -> FeatureProfile:
        return profile_features(self.unfilled)

    @cached_property
    def holdout(self) -> Holdout:
        return stratified_holdout(self.unfilled.filter(is_labelled()))

    @property
    def fill_values(self) -> Mapping[str, float]:
        return self._given_fill_values or self.profile.fill_values

    @cached_property
    def filled(self) -> DataFrame:
        return impute_features(self.unfilled, self.fill_values)

    @property
    def table(self) -> DataFrame:
        """The imputed feature table to persist, with each feature's ``fill_value`` in its column metadata."""
        metadata = {
            name: {"fill_value": value} for name, value in self.fill_values.items()
        }
        return self.filled.select(
            *(
                col(name).alias(name, metadata=metadata.get(name))
                for name in _TABLE_COLUMNS
            )
        )

    @property
    def labelled(self) -> DataFrame:
        return self.filled.filter(is_labelled())

    @cached_property
    def split(self) -> DataFrame:
        """The labelled readings with their ``split_name``."""
        run_concurrently(self.spark, lambda: self.fill_values, lambda: self.holdout)
        return self.labelled.select("*", self.holdout.split_name())

    @property
    def train(self) -> DataFrame:
        return self.split.filter("split_name = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.split.filter("split_name = 'test'")


class StoredFeatures(FeatureSet):
    """Features loaded from a persisted ``FeatureSet.table``, skipping deduplication and median computation.

    The split and fill values match those of the source readings, but imputed values can no longer be identified.
    """

    def __init__(self, features_df: DataFrame):
        require_columns(features_df, _TABLE_COLUMNS)
        fill_values = {
            name: features_df.schema[name].metadata.get("fill_value")
            for name in FEATURES
        }
        if None in fill_values.values():
            raise InputError(
                "The feature table does not record its fill values; prepare it again"
            )
        self.spark = features_df.sparkSession
        self._given_fill_values = fill_values
        self.unfilled = features_df
