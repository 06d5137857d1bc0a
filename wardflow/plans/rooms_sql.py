"""DuckDB SQL equivalents of the bed management reports."""

from wardflow.plans.common_sql import DOCTORS, ROOM_DAYS, ROOMS, STAYS

ROOM_OCCUPANCY = f"""
SELECT room_id, stay_date, count(*) AS occupants, occupants > 3 AS over_limit
FROM {ROOM_DAYS} GROUP BY room_id, stay_date
"""

ROOM_BREACH_RUNS = f"""
SELECT room_id, min(stay_date) AS first_day, max(stay_date) AS last_day, count(*)::INT AS n_days, max(occupants) AS peak
FROM (
    SELECT *, stay_date - row_number() OVER (PARTITION BY room_id ORDER BY stay_date)::INT AS run
    FROM ({ROOM_OCCUPANCY}) WHERE over_limit
) GROUP BY room_id, run
"""

OVERLAPPING_STAYS = f"""
SELECT x.a_id AS a_id_1, y.a_id AS a_id_2, x.room_id,
    greatest(least(x.d, y.d) - greatest(x.a, y.a), 0)::INT AS shared_days
FROM {STAYS} x JOIN {STAYS} y ON x.room_id = y.room_id AND x.a_id < y.a_id AND x.a < y.d AND y.a < x.d
"""

# One row per waiting stay and candidate room in its department, with an availability flag.
ROOM_OPTIONS = f"""(
    SELECT request.a_id, doctor.department, room.room_id, count(other.a_id) < 3 AS free
    FROM {STAYS} request
    LEFT JOIN {DOCTORS} doctor USING (d_id)
    LEFT JOIN {ROOMS} room ON room.department = doctor.department
    LEFT JOIN {STAYS} other ON other.room_id = room.room_id AND other.a < request.d AND other.d > request.a
    WHERE request.room_id IS NULL GROUP BY ALL
)"""

AVAILABLE_ROOMS = f"""
SELECT a_id, department, count(room_id) AS n_rooms, count(room_id) FILTER (free) AS n_free,
    min(room_id) FILTER (free) AS first_free_room
FROM {ROOM_OPTIONS} GROUP BY a_id, department
"""

DAILY_CENSUS = f"""
WITH days AS (
    SELECT department, beds, DATE '2025-01-01' + unnest(range(90))::INT AS census_date
    FROM (SELECT department, 3 * count(*) AS beds FROM {ROOMS} WHERE department IS NOT NULL GROUP BY department)
), located AS (SELECT department, a, d FROM {STAYS} JOIN {ROOMS} USING (room_id) WHERE a <= d)
SELECT department, census_date,
    count(*) FILTER (a = census_date) AS admitted,
    count(*) FILTER (d = census_date) AS discharged,
    count(*) FILTER (a <= census_date AND d > census_date) AS occupied,
    beds, occupied / beds AS utilization
FROM days LEFT JOIN located USING (department) GROUP BY department, census_date, beds
"""
