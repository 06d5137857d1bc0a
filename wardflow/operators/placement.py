"""Capacity-constrained assignment of stays to rooms.

Each department's rooms are partitioned into blocks, and each block is processed by its own task. A request starts in a
random block. If it cannot be placed there, it is retried in a block that still has an available room, until none
remains. Occupancy only increases, so a request that fits no room never needs to be retried.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow.functions.draws import DEFAULT_SEED
from wardflow.operators.blocks import BLOCK_KEY, RoomBlocks
from wardflow.operators.intervals import (
    END_COL,
    START_COL,
    filter_nonempty_stays,
    occupancy_periods,
)
from wardflow.operators.joins import lookup_join, materialize_for_lookup, union_all
from wardflow.operators.selection import top_k_per_key
from wardflow.operators.vacancy import pick_free_room
from wardflow.sources.scratch import Staging, materialize

ROOMS_PER_BLOCK = 256


def assign_rooms_to_stays(
    requests: DataFrame,
    rooms: DataFrame,
    stays: DataFrame,
    key: str,
    cap: int,
    seed: int = DEFAULT_SEED,
    rooms_per_block: int = ROOMS_PER_BLOCK,
) -> DataFrame:
    """Add a `room_id` to each request so that, on its dates, the room holds at most `cap` existing and new stays.

    Each request must cover at least one day, and `key` is its integer ID column. `room_id` is null only if, after all
    assignments, no room in the department has capacity for the request.
    """
    with Staging(requests.sparkSession) as stage:
        requests, blocks = stage(requests), RoomBlocks(rooms, rooms_per_block, stage)
        bookings = filter_nonempty_stays(stays, "room_id").select(
            "room_id", START_COL, END_COL
        )
        block_requests = stage(
            blocks.deal(requests.select(key, "department", START_COL, END_COL), key)
        )
        assignments = []
        while True:
            # A block cannot take more requests with the same start date than it has beds. Defer the rest one iteration.
            batch_df = top_k_per_key(
                block_requests,
                [*BLOCK_KEY, START_COL],
                [END_COL, key],
                cap * rooms_per_block,
            )
            assigned_df = stage(_assign_first_fit(blocks, batch_df, bookings, key, cap))
            assignments.append(assigned_df.select(key, "room_id"))
            bookings = bookings.unionByName(assigned_df.select(bookings.columns))

            pending_df = stage(
                block_requests.join(assigned_df, key, "left_anti").drop("block")
            )
            if pending_df.isEmpty():
                break
            # Restrict later iterations to departments with pending requests.
            rooms = stage(
                rooms.join(
                    materialize_for_lookup(
                        pending_df.select("department").distinct(), stage
                    ),
                    "department",
                    "semi",
                )
            )
            bookings = stage(
                lookup_join(bookings, rooms.select("room_id"), "room_id", "left_semi")
            )
            blocks = RoomBlocks(rooms, rooms_per_block, stage)
            full_periods = occupancy_periods(bookings, "room_id").where(
                col("occupants") >= cap
            )
            # A room is available unless the request overlaps a period when it is at capacity.
            retry_df = pick_free_room(
                pending_df,
                rooms,
                full_periods,
                key,
                cap=1,
                seed=seed + len(assignments),
                stage=stage,
            )
            block_requests = stage(blocks.deal(retry_df, "room_id").drop("room_id"))
            if block_requests.isEmpty():
                break
        return materialize(requests.join(union_all(assignments), key, "left"))


def _assign_first_fit(
    blocks: RoomBlocks, requests: DataFrame, bookings: DataFrame, key: str, cap: int
) -> DataFrame:
    """Assign each block's requests, earliest discharge first, to the first room in the block with capacity."""

    def assign_block(
        requests_pdf: pd.DataFrame, bookings_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        room_ids, room_idx = np.unique(bookings_pdf["room_id"], return_inverse=True)
        days = np.unique(
            np.concatenate(
                [
                    requests_pdf[START_COL],
                    requests_pdf[END_COL],
                    bookings_pdf[START_COL],
                    bookings_pdf[END_COL],
                ]
            )
        )
        deltas = np.zeros((len(days), len(room_ids)), dtype=np.int64)
        np.add.at(
            deltas,
            (days.searchsorted(bookings_pdf[START_COL]), room_idx),
            bookings_pdf["count"].to_numpy(),
        )
        np.subtract.at(
            deltas,
            (days.searchsorted(bookings_pdf[END_COL]), room_idx),
            bookings_pdf["count"].to_numpy(),
        )
        occupancy = deltas.cumsum(axis=0)

        requests_pdf = requests_pdf.sort_values([END_COL, START_COL, key])
        assigned_idx = np.full(len(requests_pdf), -1)
        for i, (start, end) in enumerate(
            zip(
                days.searchsorted(requests_pdf[START_COL]),
                days.searchsorted(requests_pdf[END_COL]),
            )
        ):
            has_capacity = occupancy[start:end].max(axis=0) < cap
            if has_capacity.any():
                assigned_idx[i] = has_capacity.argmax()
                occupancy[start:end, assigned_idx[i]] += 1
        return requests_pdf[assigned_idx >= 0].assign(
            room_id=room_ids[assigned_idx[assigned_idx >= 0]]
        )

    return blocks.apply(requests, bookings, assign_block, "room_id bigint")
