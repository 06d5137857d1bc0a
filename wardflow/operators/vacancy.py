"""Find the rooms in a department that are free for a requested stay.

A room is unavailable if `cap` or more of its stays overlap the request (start before it ends and end after it starts),
whether or not those stays overlap each other. Requests do not block each other.

For a given room and start date, consider the stays that end after that date. The `cap`-th earliest of their start
dates is the `limit`: a request with that start date fits if and only if it ends by the limit. The limit changes only
on the room's discharge dates, so one pass over its stays yields a few *availability intervals*: ranges of start dates
with the same limit. Rooms with the same interval are aggregated, after which the size of every table except the
requests is bounded by the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    date_from_unix_date,
    desc,
    explode,
    first,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from wardflow.functions.columns import all_not_null
from wardflow.functions.draws import DEFAULT_SEED, seeded_hash
from wardflow.operators.intervals import END_COL, START_COL
from wardflow.operators.joins import fits_broadcast, lookup_join, union_all
from wardflow.operators.matching import assign_random_candidate
from wardflow.operators.numbering import assign_shuffled_ids
from wardflow.sources.scratch import Stage, unstaged

ROOMS_PER_PAGE = 32
# Sentinel day number, later than any real date.
MAX_DAY_NUMBER = 2**31 - 1

_PERIOD_COLUMNS = ["department", START_COL, END_COL]
_AVAILABILITY_COLUMNS = ["department", "from_day", "until_day", "limit"]


def count_free_rooms(
    requests_df: DataFrame,
    rooms_df: DataFrame,
    stays_df: DataFrame,
    cap: int,
    stage: Stage = unstaged,
) -> DataFrame:
    """Add the department's `n_rooms`, `n_free` and `first_free_room` (the lowest free room id) to each request."""
    result_cols = ["n_rooms", "n_free", "first_free_room"]
    periods_df = (
        _rank_availability_with_requests(
            requests_df, _build_room_availability(rooms_df, stays_df, cap)
        )
        .filter(all_not_null(END_COL))
        .select(*_PERIOD_COLUMNS, *result_cols)
    )
    return (
        lookup_join(requests_df, stage(periods_df), _PERIOD_COLUMNS)
        .fillna(0, result_cols[:2])
        .select(*requests_df.columns, *result_cols)
    )


def pick_free_room(
    requests_df: DataFrame,
    rooms_df: DataFrame,
    stays_df: DataFrame | None,
    key: str,
    cap: int,
    seed: int = DEFAULT_SEED,
    stage: Stage = unstaged,
    rooms_per_page: int = ROOMS_PER_PAGE,
) -> DataFrame:
    """Add the `room_id` of a uniformly sampled free room to each request. Requests with no free room are dropped.

    Each request gets a random index into its free rooms. Cumulative counts map that index to an availability interval,
    and the rooms sharing that interval are numbered so that the index resolves to one room.
    """
    if stays_df is None:
        candidates_df = rooms_df.select("department", "room_id")
        return assign_random_candidate(
            requests_df, candidates_df, "department", key, "room_id", seed, stage
        ).filter(all_not_null("room_id"))

    availability_df = stage(_build_room_availability(rooms_df, stays_df, cap))
    ranked_df = stage(
        _rank_availability_with_requests(requests_df, availability_df).filter(
            "n_free > 0"
        )
    )
    room_index, n_free = col("_at"), col("n_free")
    counted_df = lookup_join(
        requests_df,
        ranked_df.filter(all_not_null(END_COL)).select(*_PERIOD_COLUMNS, "n_free"),
        _PERIOD_COLUMNS,
        "inner",
    )
    indexed_df = counted_df.select(
        *requests_df.columns, (seeded_hash("room", [key], seed) % n_free).alias("_at")
    )

    # Bucket the indexes into pages to turn the range join against availability intervals into an equi-join.
    start_index = n_free - col("n_offering")
    page_key = ["department", START_COL, "_page"]
    pages = explode(
        sequence(
            floor(start_index / rooms_per_page), floor((n_free - 1) / rooms_per_page)
        )
    )
    paged_df = ranked_df.filter(isnull(END_COL)).select(
        *_AVAILABILITY_COLUMNS, START_COL, "n_offering", "n_free", pages.alias("_page")
    )
    same_page_df = lookup_join(
        indexed_df.withColumn("_page", floor(room_index / rooms_per_page)),
        paged_df,
        page_key,
        "inner",
        stage=stage,
    )
    matched_df = same_page_df.filter(
        room_index.between(start_index, n_free - 1)
    ).withColumn("_number", room_index - start_index + 1)

    numbered_df = assign_shuffled_ids(
        availability_df, "room_id", "_number", seed, _AVAILABILITY_COLUMNS
    )
    room_key = [*_AVAILABILITY_COLUMNS, "_number"]
    matched_df = matched_df.select(*requests_df.columns, *room_key[1:])
    if fits_broadcast(availability_df):
        return matched_df.join(broadcast(numbered_df), room_key).select(
            *requests_df.columns, "room_id"
        )
    return lookup_join(matched_df, numbered_df, room_key, "inner", stage=stage).select(
        *requests_df.columns, "room_id"
    )


def _build_room_availability(
    rooms_df: DataFrame, stays_df: DataFrame, cap: int
) -> DataFrame:
    """Return each room's `limit` for requests starting in [`from_day`, `until_day`), all as days since the epoch.

    Identical stays count at most `cap` times, so the rows per room are bounded by the calendar. Each room also gets a
    sentinel stay in the far future, which carries its department and covers the days after its last discharge.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    stay_counts_df = (
        stays_df.filter(all_not_null("room_id", START_COL, END_COL))
        .groupBy("room_id", START_COL, END_COL)
        .count()
    )
    repeated_start = explode(
        array_repeat(unix_date(START_COL), least("count", lit(cap)).cast("int"))
    )
    booked_df = stay_counts_df.select(
        "room_id", repeated_start.alias("begins"), unix_date(END_COL).alias("until_day")
    )
    sentinel_df = rooms_df.select("room_id", "department").withColumns(
        {"begins": lit(MAX_DAY_NUMBER), "until_day": lit(MAX_DAY_NUMBER)}
    )

    # The running k-th smallest value is the running minimum of max(value, (k - 1)-th smallest preceding value).
    room_window = Window.partitionBy("room_id").orderBy(desc("until_day"), "begins")
    preceding_window, running_window = (
        room_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (-1, 0)
    )
    df = union_all([booked_df, sentinel_df]).withColumn("limit", col("begins"))
    for _ in range(cap - 1):
        df = df.withColumn(
            "limit", greatest("begins", F.min("limit").over(preceding_window))
        )
    availability_df = df.select(
        "room_id",
        first("department").over(running_window).alias("department"),
        lead("until_day", default=-MAX_DAY_NUMBER).over(room_window).alias("from_day"),
        "until_day",
        F.min("limit").over(running_window).alias("limit"),
    )
    return availability_df.filter("department IS NOT NULL AND from_day < until_day")


def _rank_availability_with_requests(
    requests_df: DataFrame, availability_df: DataFrame
) -> DataFrame:
    """Interleave availability intervals and requested periods by descending limit, per department and start date.

    Period rows have a discharge date and sort after the intervals that can serve them. Interval rows have a room count
    in `n_offering`. Every row gets the running room count `n_free`, the running minimum room id `first_free_room` and
    the total room count `n_rooms`.
    """
    periods_df = (
        requests_df.select(_PERIOD_COLUMNS)
        .filter(all_not_null(*_PERIOD_COLUMNS))
        .distinct()
    )
    start_days_df = periods_df.groupBy("department").agg(
        collect_set(unix_date(START_COL)).alias("days")
    )
    room_counts_df = availability_df.groupBy(_AVAILABILITY_COLUMNS).agg(
        count("*").alias("n_offering"), F.min("room_id").alias("room_id")
    )
    daily_df = room_counts_df.join(start_days_df, "department").withColumn(
        "days", explode("days")
    )
    daily_df = daily_df.filter("from_day <= days AND days < until_day").withColumn(
        START_COL, date_from_unix_date("days")
    )

    day_window = Window.partitionBy("department", START_COL)
    ordered_window = day_window.orderBy(
        desc("limit"), asc_nulls_last("from_day"), "until_day"
    )
    combined_df = union_all(
        [daily_df.drop("days"), periods_df.withColumn("limit", unix_date(END_COL))]
    )
    window_aggregates = {
        "n_free": F.sum("n_offering").over(ordered_window),
        "first_free_room": F.min("room_id").over(ordered_window),
        "n_rooms": F.sum("n_offering").over(
            ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    return combined_df.withColumns(window_aggregates).drop("room_id")
