"""Recursive DuckDB SQL reference queries for infection control. These use pairwise joins, so suit small data only."""

from wardflow.plans.common_sql import ROOM_DAYS

_CONTACTS = f"""(
    SELECT DISTINCT x.p_id AS source, y.p_id AS target, stay_date
    FROM {ROOM_DAYS} x JOIN {ROOM_DAYS} y USING (room_id, stay_date) WHERE x.p_id <> y.p_id
)"""

ROOM_CONTACT_CLUSTERS = f"""
WITH RECURSIVE contacts AS MATERIALIZED {_CONTACTS},
lowest(p_id, cluster_id) USING KEY (p_id) AS (
    SELECT DISTINCT p_id, p_id FROM {ROOM_DAYS} WHERE p_id IS NOT NULL
    UNION ALL
    SELECT target, min(changed.cluster_id)
    FROM lowest changed JOIN contacts ON source = changed.p_id JOIN recurring.lowest known ON known.p_id = target
    WHERE changed.cluster_id < known.cluster_id GROUP BY target
)
SELECT p_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lowest
"""

TRACE_INFLUENZA_EXPOSURE = f"""
WITH RECURSIVE contacts AS MATERIALIZED {_CONTACTS},
exposures(p_id, day, tested) AS (
    SELECT p_id, test_date, true FROM lab_tests JOIN test_catalog USING (l_id)
    WHERE test_result = 'Positive' AND contains(test_name, 'Influenza') AND p_id IS NOT NULL AND test_date IS NOT NULL
    UNION
    SELECT target, stay_date, false FROM exposures JOIN contacts ON source = p_id AND stay_date > day
)
SELECT p_id, min(day) AS exposure_date, bool_or(tested) AS tested_positive FROM exposures GROUP BY p_id
"""

ROOMMATES_OF_CASES = f"""
WITH cases AS (
    SELECT p_id, test_date FROM lab_tests JOIN test_catalog USING (l_id)
    WHERE test_result = 'Positive' AND contains(test_name, 'Influenza') AND test_date IS NOT NULL
), contagious AS (SELECT room_id, stay_date FROM {ROOM_DAYS} JOIN cases USING (p_id) WHERE stay_date >= test_date)
SELECT a_id, p_id, room_id, min(stay_date) AS first_contact, max(stay_date) AS last_contact, count(*) AS contact_days
FROM {ROOM_DAYS} SEMI JOIN contagious USING (room_id, stay_date) ANTI JOIN cases USING (p_id)
WHERE p_id IS NOT NULL GROUP BY ALL
"""
