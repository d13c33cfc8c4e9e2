"""Streaming model serving with policy-driven retraining."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wearlens.domain import LABEL, MIN_STABLE_ROWS, MIN_TRAIN_ROWS, SENSORS
from wearlens.functions.columns import period_start
from wearlens.functions.sensors import is_labelled, with_features, with_model_inputs
from wearlens.models.forest import get_forest_node_counts
from wearlens.models.registry import ModelRegistry
from wearlens.models.scoring import score
from wearlens.models.training import STANDARD_FOREST, ForestSettings, fit_forest
from wearlens.operators.features import impute_features, profile_features
from wearlens.operators.retraining import replay_retraining_policy
from wearlens.operators.weights import class_sizes
from wearlens.runtime import (
    map_concurrently,
    resolve_output_dir,
    create_local_dataframe,
)
from wearlens.sources.outputs import OutputTable
from wearlens.sources.tables import read_table
from wearlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    upsert_stream,
    stream_table,
)

log = logging.getLogger(__name__)

SERVED_SCHEMA = """reading_id bigint, machine_id bigint, plant_id bigint, received_at timestamp_ntz,
                   model_id bigint, model_reason string, failure_prob double, predicted int"""
SCHEDULE_SCHEMA = """month_start date, model_id bigint, model_reason string, baseline_month date,
                     fill_values map<string, double>"""

# A month counts as started once it reaches this fraction of the active month's reading count. Skipping months,
# which can indicate a bad clock, requires the larger fraction.
NEXT_MONTH_MIN_FRACTION = 0.01
LATER_MONTH_MIN_FRACTION = 0.5


class _ScheduleEntry(NamedTuple):
    """A model schedule row: the model that is active from this month on, and the reason it was deployed."""

    month_start: date
    model_id: int
    model_reason: str
    baseline_month: date
    fill_values: dict[str, float]


def _compute_fill_values(unimputed_df: DataFrame) -> dict[str, float]:
    return {
        name: float(value)
        for name, value in profile_features(unimputed_df).fill_values.items()
    }


def _get_started_months(
    active_month: date | None, reading_counts: Mapping[date, int]
) -> list[date]:
    """Return the months after ``active_month`` that have enough readings to count as started.

    The threshold prevents a few outlier timestamps from advancing the schedule.
    """
    started_months = []
    for month in sorted(reading_counts):
        if active_month is None:
            max_count = max(reading_counts.values())
            min_readings = min(
                max(NEXT_MONTH_MIN_FRACTION * max_count, MIN_STABLE_ROWS), max_count
            )
        elif month <= active_month:
            continue
        else:
            min_fraction = (
                NEXT_MONTH_MIN_FRACTION
                if (month - active_month).days <= 31
                else LATER_MONTH_MIN_FRACTION
            )
            min_readings = max(
                min_fraction * reading_counts[active_month], MIN_STABLE_ROWS
            )
        if reading_counts[month] >= min_readings:
            started_months.append(active_month := month)
        else:
            log.warning(
                "%d reading(s) received in %s are too few to begin that month",
                reading_counts[month],
                f"{month:%Y-%m}",
            )
    return started_months


class _ModelServer:
    """Ingests readings and scores them once the backlog is drained. All state is persisted in its tables."""

    def __init__(
        self,
        registry: ModelRegistry,
        reading_schema: StructType,
        settings: ForestSettings,
    ):
        self.spark = registry.spark
        self.models = registry
        self.settings = settings
        output_root = registry.folder
        self.history = OutputTable(
            self.spark,
            f"{output_root}/arrived_readings",
            reading_schema,
            sorted_by="month_start",
        )
        self.schedule = OutputTable(
            self.spark, f"{output_root}/model_schedule", SCHEDULE_SCHEMA
        )
        self.served = OutputTable(
            self.spark, f"{output_root}/served_predictions", SERVED_SCHEMA
        )

    def take_in_and_serve(self, readings_df: DataFrame, batch_id: int) -> None:
        self.history.append(readings_df, batch_id)
        self.serve()

    def serve(self) -> None:
        """Update the model schedule, and score the readings ingested since the last scored batch."""
        unscored_df = with_features(
            self.history.appended_since(self.served.last_version() + 1)
        )
        if months := sorted(
            row.month_start
            for row in unscored_df.select("month_start").distinct().collect()
        ):
            schedule = sorted(
                _ScheduleEntry(*row) for row in self.schedule.read().collect()
            )
            if not schedule or months[-1] > schedule[-1].month_start:
                schedule = self._extended(schedule)
            self.served.append(
                self._score(unscored_df, months, schedule), self.history.last_version()
            )

    def _received(self, condition: Column) -> DataFrame:
        return with_features(self.history.read()).filter(condition)

    def _before(self, month: date) -> DataFrame:
        return self._received(col("month_start") < month)

    def _record(self, entries: list[_ScheduleEntry]) -> list[_ScheduleEntry]:
        self.schedule.append(
            create_local_dataframe(self.spark, entries, SCHEDULE_SCHEMA)
        )
        return entries

    def _extended(self, schedule: list[_ScheduleEntry]) -> list[_ScheduleEntry]:
        """Extend the schedule with newly started months, retraining where needed, and return it.

        The initial model is recorded before any other is published, and new models are published before their
        entries are written. A restart therefore uses the same initial model, and the schedule only references
        forests that were trained for it.
        """
        active_month = schedule[-1].month_start if schedule else None
        recent_df = self._received(
            col("month_start") >= active_month if active_month else lit(True)
        )
        new_months = _get_started_months(
            active_month, dict(recent_df.groupBy("month_start").count().collect())
        )
        if not schedule:
            first_month, (forest, fill_values) = (
                new_months.pop(0),
                self.models.load_model(),
            )
            fill_values = fill_values or _compute_fill_values(
                self._received(col("month_start") == first_month)
            )
            schedule = self._record(
                [
                    _ScheduleEntry(
                        first_month, forest.model_id, "stored", first_month, fill_values
                    )
                ]
            )
        if new_months:
            new_entries = self._plan(schedule, new_months)
            self._train(
                [
                    entry
                    for entry in new_entries
                    if entry.model_id != schedule[-1].model_id
                ]
            )
            schedule = schedule + self._record(new_entries)
        return schedule

    def _plan(
        self, schedule: Sequence[_ScheduleEntry], new_months: Sequence[date]
    ) -> list[_ScheduleEntry]:
        """Assign a model to each new month, based on the retraining decision for the preceding, now closed, month."""
        last_entry, new_entries, unused_ids = (
            schedule[-1],
            [],
            count(self.models.next_model_id()),
        )
        closed_months = [
            entry.month_start
            for entry in schedule
            if entry.month_start >= last_entry.baseline_month
        ] + new_months[:-1]
        policy_df = replay_retraining_policy(
            self._received(col("month_start").isin(closed_months)), []
        )
        decisions = dict(policy_df.select("month_start", "decision").collect())
        for month in new_months:
            decision = decisions[last_entry.month_start]
            if decision in ("drift", "quarterly"):
                last_entry = last_entry._replace(baseline_month=last_entry.month_start)
                class_counts = class_sizes(self._before(month))
                if (
                    len(class_counts) == 2
                    and sum(class_counts.values()) >= MIN_TRAIN_ROWS
                ):
                    fill_values = _compute_fill_values(self._before(month))
                    last_entry = last_entry._replace(
                        model_id=next(unused_ids),
                        model_reason=decision,
                        fill_values=fill_values,
                    )
                else:
                    log.warning(
                        "Too few labels before %s to retrain; model %d stays",
                        month,
                        last_entry.model_id,
                    )
            last_entry = last_entry._replace(month_start=month)
            new_entries.append(last_entry)
        return new_entries

    def _train(self, entries: Sequence[_ScheduleEntry]) -> None:
        """Train and publish each scheduled model, using the readings received before its first active month."""
        first_entries = sorted(
            {entry.model_id: entry for entry in reversed(entries)}.values()
        )

        def fit_model(entry: _ScheduleEntry) -> DataFrame:
            log.info(
                "Training model %d for %s (%s)",
                entry.model_id,
                entry.month_start,
                entry.model_reason,
            )
            imputed_df = impute_features(
                self._before(entry.month_start).filter(is_labelled()), entry.fill_values
            )
            train_df = with_model_inputs(imputed_df, self.settings.features)
            return fit_forest(train_df, self.settings, model_id=entry.model_id)

        for entry, trees_df in zip(
            first_entries, map_concurrently(self.spark, fit_model, first_entries)
        ):
            self.models.publish(trees_df, self.settings.features, entry.fill_values)

    def _score(
        self,
        unscored_df: DataFrame,
        months: Sequence[date],
        schedule: Sequence[_ScheduleEntry],
    ) -> DataFrame:
        entry_by_month = {
            month: max(
                (entry for entry in schedule if entry.month_start <= month),
                default=schedule[0],
            )
            for month in months
        }

        def score_with_model(entry: _ScheduleEntry) -> DataFrame:
            model_months = [
                month
                for month in months
                if entry_by_month[month].model_id == entry.model_id
            ]
            imputed_df = impute_features(
                unscored_df.filter(col("month_start").isin(model_months)),
                entry.fill_values,
            )
            return score(
                imputed_df, self.models.load_model(entry.model_id).forest
            ).withColumns(
                {
                    "model_id": lit(entry.model_id).cast("long"),
                    "model_reason": lit(entry.model_reason),
                }
            )

        entry_by_model_id = {entry.model_id: entry for entry in entry_by_month.values()}
        return reduce(
            DataFrame.union,
            map_concurrently(self.spark, score_with_model, entry_by_model_id.values()),
        )


def _stream_deduplicated_readings(
    spark: SparkSession, data_dir: str, pace: TriggerSettings
) -> DataFrame:
    return (
        stream_table(spark, data_dir, "sensor_readings", pace)
        .select(
            "reading_id",
            "machine_id",
            "plant_id",
            "received_at",
            "machine_type",
            *SENSORS,
            LABEL,
        )
        .dropDuplicates(["reading_id"])
        .select("*", period_start("received_at", "month"))
    )


def stream_retrain_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Score incoming readings into ``served_predictions``, retraining quarterly or on drift.

    Serving starts with the current model in ``output_dir`` or, if there is none, the latest stored forest. Readings
    are grouped by the month of ``received_at``. When a month closes, the retraining policy is evaluated on the
    fleet's readings. If retraining is due, a forest is trained on all labels received so far and serves from the
    next month on; the previous model becomes a backup. No reading is therefore scored by a model trained on it.
    ``model_schedule`` records each month's model.

    The backlog is fully ingested, within the batch limits of ``pace``, before any month closes, so results do not
    depend on micro-batch boundaries. A long-running query then processes all available data in each batch.
    """
    registry = ModelRegistry(spark, resolve_output_dir(spark, output_dir))
    if not registry.saved_paths():
        trees_df = read_table(spark, data_dir, "forest_trees")
        registry.publish(
            trees_df.filter(col("model_id") == max(get_forest_node_counts(trees_df)))
        )
    backlog_df = _stream_deduplicated_readings(spark, data_dir, pace)
    server = _ModelServer(registry, backlog_df.schema, settings)
    upsert_stream(
        backlog_df, server.served, replace(pace, every=None), server.history.append
    )
    server.serve()
    if pace.every:
        unlimited_trigger = TriggerSettings(pace.every, max_bytes=None)
        upsert_stream(
            _stream_deduplicated_readings(spark, data_dir, unlimited_trigger),
            server.served,
            unlimited_trigger,
            server.take_in_and_serve,
        )
    return server.served.read()
