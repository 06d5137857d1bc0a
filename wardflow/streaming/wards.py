"""Streaming jobs that process visit notes and admissions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    datediff,
    desc_nulls_last,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.columns import all_not_null
from wardflow.functions.dates import week_start
from wardflow.functions.text import contains_phrase
from wardflow.operators.counting import sum_by
from wardflow.operators.intervals import daily_occupancy
from wardflow.operators.joins import lookup_join
from wardflow.operators.selection import top_k_per_key
from wardflow.plans.dashboard import RECENT_NOTES
from wardflow.plans.policy import DEFAULT_POLICY, VISIT_TYPES
from wardflow.plans.views import (
    visit_tags,
    select_non_null_departments,
    with_stay_dates,
)
from wardflow.sources.files import Folder
from wardflow.sources.tables import Table
from wardflow.streaming.runner import (
    append_sink,
    deduplicate_stream,
    aggregate_sink,
    start,
    upsert_sink,
)

LATE_THRESHOLD_DAYS = 7
VISIT_COUNT_COLUMNS = ("n_general", "n_routine", "n_emergency")


def track_recent_notes(
    history: DataFrame,
    patients: DataFrame,
    output: Folder,
    every: str | None = None,
    k: int = RECENT_NOTES,
) -> StreamingQuery:
    """Maintain the `recent_notes` table: the `k` most recent tagged notes per patient department.

    A note that leaves the top `k` can never re-enter it, so the table itself is the only state needed.
    """

    def enrich_notes(batch: DataFrame) -> DataFrame:
        notes_df = batch.select(
            "ph_id", "p_id", "note_date", array_join(visit_tags(), " ").alias("tags")
        )
        return lookup_join(
            notes_df, select_non_null_departments(patients), "p_id", "inner"
        )

    def select_recent_notes(notes_df: DataFrame) -> DataFrame:
        top_k_df = top_k_per_key(
            notes_df.distinct(),
            "department",
            [desc_nulls_last("note_date"), "ph_id"],
            k,
        )
        return top_k_df.select(
            "department", "place", "ph_id", "p_id", "note_date", "tags"
        )

    return start(
        history,
        [
            aggregate_sink(
                Table(output / "recent_notes"), enrich_notes, select_recent_notes
            )
        ],
        every,
    )


def count_weekly_visits(
    history: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain the `weekly_visits` table, and append notes that were recorded late to `late_notes`."""
    is_late = (
        datediff(col("recorded_at").cast("date"), "note_date") > LATE_THRESHOLD_DAYS
    )
    visit_type_flags = {
        name: contains_phrase("note", phrase)
        for name, phrase in zip(VISIT_COUNT_COLUMNS, VISIT_TYPES)
    }
    count_conditions = {
        "n": lit(True),
        **{name: col(name) for name in visit_type_flags},
        "n_late": is_late,
    }

    def count_by_week(batch: DataFrame) -> DataFrame:
        grouped = batch.groupBy(week_start("note_date").alias("week_start"))
        return grouped.agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )

    sinks = [
        aggregate_sink(
            Table(output / "weekly_visits"),
            count_by_week,
            lambda df: sum_by(df, "week_start", list(count_conditions)),
        ),
        append_sink(
            Table(output / "late_notes"),
            lambda batch: batch.filter(is_late).drop(*visit_type_flags),
        ),
    ]
    # Keep the text of late notes only, to reduce shuffle and state size.
    notes_df = history.filter(all_not_null("note_date")).withColumns(
        {**visit_type_flags, "note": when(is_late, col("note"))}
    )
    return start(deduplicate_stream(notes_df), sinks, every)


def alert_on_full_rooms(
    admissions: DataFrame,
    output: Folder,
    every: str | None = None,
    cap: int = DEFAULT_POLICY.stays_per_room,
) -> StreamingQuery:
    """Maintain the `room_alerts` table: one row for each room and day where occupancy exceeds `cap`."""
    alerts_df = daily_occupancy(with_stay_dates(admissions), "room_id").filter(
        col("occupants") > cap
    )
    table = Table(
        output / "room_alerts", partition_by="date_format(stay_date, 'yyyy-MM')"
    )
    return start(alerts_df, [upsert_sink(table, ["room_id", "stay_date"])], every)
