"""Partition each department's rooms into blocks, so that one task sees all bookings for a bounded set of rooms."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, date_from_unix_date, unix_date
from pyspark.sql.types import StructType

from wardflow.functions.columns import all_not_null
from wardflow.functions.draws import seeded_hash
from wardflow.operators.intervals import END_COL, START_COL
from wardflow.operators.joins import lookup_join, materialize_for_lookup, union_all
from wardflow.sources.scratch import Stage

BLOCK_KEY = ["department", "block"]


class RoomBlocks:
    """Hash-partitions the `room_id`s of each `department` into blocks of about `size` rooms.

    Rows whose department has no rooms are not assigned a block and are dropped.
    """

    def __init__(self, rooms: DataFrame, size: int, stage: Stage):
        self._rooms = rooms.select("room_id", "department")
        self._counts = materialize_for_lookup(
            rooms.groupBy("department").agg(ceil(count("*") / size).alias("_blocks")),
            stage,
        )

    def deal(self, df: DataFrame, id_col: str) -> DataFrame:
        """Assign each row a `block` in its department by hashing `id_col`. Using `room_id` gives that room's block."""
        block = seeded_hash("block", [col(id_col).cast("bigint")]) % col("_blocks")
        return lookup_join(df, self._counts, "department", "inner").select(
            *df.columns, block.alias("block")
        )

    def apply(
        self,
        df: DataFrame,
        stays: DataFrame,
        func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
        extra_schema: str,
    ) -> DataFrame:
        """Cogroup `df` with bookings by block and apply `func`, which returns rows with the `extra_schema` columns added.

        Bookings are stays aggregated to a `count` per `room_id`, start date and end date, so the number of rows per room
        is bounded by the date range. Every room also gets a placeholder booking with a count of 0, so that empty rooms
        are included. `func` receives the start and end dates as days since the epoch.
        """
        epoch_day_cols = {
            date_col: unix_date(date_col) for date_col in (START_COL, END_COL)
        }
        rooms = self.deal(self._rooms, "room_id")
        stay_counts = (
            stays.where(all_not_null(START_COL, END_COL))
            .groupBy("room_id", START_COL, END_COL)
            .count()
            .withColumns(epoch_day_cols)
        )
        bookings = union_all([stay_counts.join(rooms, "room_id"), rooms]).fillna(
            0, [START_COL, END_COL, "count"]
        )
        df = df.withColumns(epoch_day_cols)
        schema = StructType([*df.schema, *StructType.fromDDL(extra_schema)])
        results = (
            df.groupBy(BLOCK_KEY)
            .cogroup(bookings.groupBy(BLOCK_KEY))
            .applyInPandas(func, schema)
        )
        return results.withColumns(
            {
                date_col: date_from_unix_date(date_col)
                for date_col in (START_COL, END_COL)
            }
        )
