"""Infection control: contact tracing through shared rooms, without pairwise joins of the patients in a room."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnull,
    least,
    lit,
)

from wardflow.functions.columns import all_not_null
from wardflow.operators.graph import connected_components
from wardflow.operators.intervals import (
    END_COL,
    START_COL,
    filter_nonempty_stays,
    occupancy_periods,
    overlap_join,
    with_spells,
)
from wardflow.operators.joins import lookup_join, union_all
from wardflow.operators.skew import KeySample
from wardflow.plans.views import filter_positive_tests, read_stays
from wardflow.sources.inputs import read_input
from wardflow.sources.scratch import Stage, Staging, materialize

# Each tracing iteration stores only its delta. Merging the deltas periodically keeps the query plan small.
ITERATIONS_BETWEEN_MERGES = 6

_OCCUPANCY_PERIOD_KEY = ["room_id", "spell"]


def room_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of patients linked by shared rooms, each labelled with its lowest patient id.

    Two patients are in contact if they occupy the same room on the same day. The order of contacts is ignored.
    """
    edges = with_spells(read_stays(spark, data_dir), "room_id", "p_id").select(
        "p_id", "lowest"
    )
    with Staging(spark) as stage:
        clusters = connected_components(edges, stage)
        return materialize(
            clusters.selectExpr(
                "node AS p_id", "component AS cluster_id", "size AS cluster_size"
            )
        )


def trace_influenza_exposure(
    spark: SparkSession, data_dir: str, disease: str = "Influenza"
) -> DataFrame:
    """Trace possible exposures through shared rooms, forward in time from the positive tests for a disease."""
    return trace_exposure(
        _read_cases(spark, data_dir, disease), read_stays(spark, data_dir)
    )


def roommates_of_cases(
    spark: SparkSession, data_dir: str, disease: str = "Influenza"
) -> DataFrame:
    """List the stays to notify: those that shared a room with a confirmed case on or after its positive test date.

    Patients who tested positive themselves are excluded. Stays are joined to the merged periods in which their room
    had at least one case, so `contact_days` counts each day once regardless of the number of cases.
    """
    cases = (
        _read_cases(spark, data_dir, disease)
        .groupBy("p_id")
        .agg(F.min("exposure_date").alias("confirmed"))
    )
    stays = filter_nonempty_stays(read_stays(spark, data_dir), "room_id").filter(
        all_not_null("p_id")
    )
    with Staging(spark) as stage:
        stays = stage(
            lookup_join(
                stays.select("a_id", "p_id", "room_id", START_COL, END_COL),
                stage(cases),
                "p_id",
            )
        )
        contagious_stays = stays.filter(all_not_null("confirmed")).withColumn(
            START_COL, greatest(START_COL, "confirmed")
        )
        contagious_periods = stage(occupancy_periods(contagious_stays, "room_id"))
        overlaps = overlap_join(
            stays.filter(isnull("confirmed")), contagious_periods, "room_id"
        )
        start = greatest(f"left.{START_COL}", f"right.{START_COL}")
        end = least(f"left.{END_COL}", f"right.{END_COL}")
        contacts = overlaps.groupBy("left.a_id", "left.p_id", "left.room_id").agg(
            F.min(start).alias("first_contact"),
            date_sub(F.max(end), 1).alias("last_contact"),
            F.sum(datediff(end, start)).alias("contact_days"),
        )
        return materialize(contacts)


def trace_exposure(cases: DataFrame, stays: DataFrame) -> DataFrame:
    """Return each exposed patient's earliest `exposure_date`, with `tested_positive` set for those in `cases`.

    From the day after their own exposure, patients expose everyone who shares their room. Each iteration propagates
    exposure from the frontier (patients given a new or earlier date by the previous iteration) to their other rooms,
    until the frontier is empty. Stays that ended before the frontier's earliest date are skipped.
    """
    with Staging(cases.sparkSession) as stage:
        shared_stays = (
            with_spells(stays, "room_id", "p_id")
            .filter("lowest != highest")
            .drop("lowest", "highest")
        )
        stays = stage(shared_stays.sortWithinPartitions(END_COL))
        key_sample = KeySample(stays, "p_id", _OCCUPANCY_PERIOD_KEY)
        exposures = frontier = stage(
            _get_earliest_exposures(cases.withColumn("tested_positive", lit(True)))
        )
        for iteration in count(1):
            earliest_date = frontier.agg(F.min("exposure_date")).first()[0]
            if earliest_date is None:
                return materialize(_get_earliest_exposures(exposures))
            contacts = stage(
                _propagate_exposure(
                    frontier,
                    stays.filter(col(END_COL) > earliest_date),
                    key_sample,
                    stage,
                )
            )
            frontier = stage(_find_earlier_exposures(contacts, exposures))
            exposures = exposures.unionByName(frontier)
            if iteration % ITERATIONS_BETWEEN_MERGES == 0:
                exposures = stage(_get_earliest_exposures(exposures))


def _read_cases(spark: SparkSession, data_dir: str, disease: str) -> DataFrame:
    """Return the patient id and test date (as `exposure_date`) of each positive test whose name contains `disease`."""
    catalog = read_input(spark, data_dir, "test_catalog").filter(
        col("test_name").contains(disease)
    )
    positive_tests = filter_positive_tests(
        read_input(spark, data_dir, "lab_tests")
    ).filter(all_not_null("p_id", "test_date"))
    cases = lookup_join(
        positive_tests.select("t_id", "p_id", "l_id", "test_date"),
        catalog.select("l_id"),
        "l_id",
        "left_semi",
    )
    return cases.selectExpr("p_id", "test_date AS exposure_date")


def _get_earliest_exposures(exposures: DataFrame) -> DataFrame:
    return exposures.groupBy("p_id").agg(
        F.min("exposure_date").alias("exposure_date"),
        bool_or("tested_positive").alias("tested_positive"),
    )


def _find_earlier_exposures(
    contacts: DataFrame, known_exposures: DataFrame
) -> DataFrame:
    """Return exposures for patients who have no known exposure or whose first contact predates it."""
    by_patient = union_all(
        [contacts, known_exposures.join(contacts, "p_id", "left_semi")]
    ).groupBy("p_id")
    earliest_dates = by_patient.agg(
        F.min("exposure_date").alias("known"), F.min("contact").alias("contact")
    )
    updates = earliest_dates.filter("known IS NULL OR contact < known")
    return updates.selectExpr(
        "p_id", "contact AS exposure_date", "false AS tested_positive"
    )


def _propagate_exposure(
    exposed: DataFrame, stays: DataFrame, key_sample: KeySample, stage: Stage
) -> DataFrame:
    """Return each patient's first `contact` date, propagated from the `exposed` patients within an occupancy period.

    Anyone who stays overnight is contagious the next day, so a contagious period remains contagious until it ends.
    """
    contagious_from = greatest(START_COL, date_add("exposure_date", 1))
    exposed_stays = lookup_join(stays, exposed, "p_id", "inner", key_sample).withColumn(
        "since", contagious_from
    )
    periods = (
        exposed_stays.filter(col("since") < col(END_COL))
        .groupBy(_OCCUPANCY_PERIOD_KEY)
        .agg(F.min("since").alias("since"))
    )
    contacts = lookup_join(
        stays, stage(periods), _OCCUPANCY_PERIOD_KEY, "inner", key_sample
    ).filter(col("since") < col(END_COL))
    return contacts.groupBy("p_id").agg(
        F.min(greatest("since", START_COL)).alias("contact")
    )
