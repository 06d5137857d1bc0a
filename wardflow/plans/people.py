"""Patient and staff views that combine multiple tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    greatest,
    lit,
)

from wardflow.functions.columns import all_not_null
from wardflow.functions.draws import DEFAULT_SEED
from wardflow.functions.text import UNKNOWN_LABEL
from wardflow.operators.counting import join_counts, crosstab, rank_by_count
from wardflow.operators.intervals import END_COL, START_COL, stay_length
from wardflow.operators.joins import lookup_join, union_all
from wardflow.operators.numbering import add_row_number, assign_shuffled_ids
from wardflow.operators.selection import top_k_per_key
from wardflow.plans.policy import DEFAULT_POLICY, POSITIVE
from wardflow.plans.views import (
    read_departments,
    select_non_null_departments,
    with_stay_dates,
)
from wardflow.sources.inputs import read_input
from wardflow.sources.scratch import Staging, materialize

# Sort order for events on the same day.
EVENT_KINDS = ("test", "admission", "visit", "discharge")


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tests, drugs, stays and visits into one row per patient.

    The four tables are unioned and aggregated once, so only a single one-to-one join with patients is needed.
    """
    is_positive = (col("test_result") == POSITIVE).alias("is_positive")
    stays = with_stay_dates(read_input(spark, data_dir, "admissions"))
    records = union_all(
        [
            read_input(spark, data_dir, "lab_tests")
            .select("p_id", "t_id", "test_date", is_positive)
            .distinct(),
            read_input(spark, data_dir, "drugs").select("p_id", "c_id"),
            stays.select("p_id", "a_id", greatest(stay_length(), lit(0)).alias("days")),
            read_input(spark, data_dir, "patient_history")
            .select("p_id", "ph_id", "note_date")
            .distinct(),
        ]
    )
    totals = records.groupBy("p_id").agg(
        count("t_id").alias("n_tests"),
        count_if("is_positive").alias("n_positive"),
        count("c_id").alias("n_drugs"),
        count("a_id").alias("n_admissions"),
        F.sum("days").alias("bed_days"),
        count("ph_id").alias("n_visits"),
        F.max("test_date").alias("last_test_date"),
        F.max("note_date").alias("last_visit_date"),
    )
    return (
        read_departments(spark, data_dir, "patients")
        .join(totals, "p_id", "left")
        .fillna(0)
    )


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's timeline of tests, admissions, visits and discharges, with the days between events.

    Same-day events are sorted by `EVENT_KINDS` order, then by ID. Events with a null or unparseable date are dropped.
    """

    def unpivot_events(df: DataFrame, id_col: str, **date_cols: str) -> DataFrame:
        stack_args = ", ".join(
            f"{EVENT_KINDS.index(kind)}, {date_col}"
            for kind, date_col in date_cols.items()
        )
        stack_expr = f"stack({len(date_cols)}, {stack_args}) AS (kind, event_date)"
        return df.selectExpr("p_id", f"{id_col} AS source_id", stack_expr)

    admissions = with_stay_dates(read_input(spark, data_dir, "admissions"))
    sources = [
        unpivot_events(
            read_input(spark, data_dir, "lab_tests"), "t_id", test="test_date"
        ),
        unpivot_events(admissions, "a_id", admission=START_COL, discharge=END_COL),
        unpivot_events(
            read_input(spark, data_dir, "patient_history"), "ph_id", visit="note_date"
        ),
    ]
    timeline = add_row_number(
        union_all(sources).filter(all_not_null("p_id", "event_date")),
        order=["event_date", "kind", "source_id"],
        name="event_no",
        group="p_id",
        previous={"previous_date": "event_date"},
        distinct=True,
    )
    return timeline.select(
        get(lit(list(EVENT_KINDS)), "kind").alias("event_kind"),
        "source_id",
        "p_id",
        "event_date",
        "event_no",
        datediff("event_date", "previous_date").alias("gap_days"),
    )


def shuffle_patient_ids(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each patient a study ID, numbered from 1 in random order to hide the registration order."""
    return assign_shuffled_ids(
        read_input(spark, data_dir, "patients").select("p_id"), "p_id", "study_id", seed
    )


def top_drugs_per_department(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the `k` drugs most frequently dispensed to each department's patients.

    Ties are broken by drug name. `share` is relative to all of the department's records with a non-null drug name.
    """
    drugs = (
        read_input(spark, data_dir, "drugs")
        .select("c_id", "p_id", "drug_name")
        .filter(all_not_null("drug_name"))
    )
    enriched = lookup_join(
        drugs,
        select_non_null_departments(read_input(spark, data_dir, "patients")),
        "p_id",
        "inner",
    )
    counts = enriched.groupBy("department", "drug_name").agg(
        count("*").alias("n"), count_distinct("p_id").alias("n_patients")
    )
    with Staging(spark) as stage:
        counts = stage(counts)
        totals = counts.groupBy("department").agg(F.sum("n").alias("total"))
        top = top_k_per_key(counts, "department", [desc("n"), "drug_name"], k).join(
            totals, "department"
        )
        return materialize(
            top.selectExpr(
                "department",
                "place",
                "drug_name",
                "n",
                "n_patients",
                "n / total AS share",
            )
        )


def doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors within each department by the number of distinct patients they tested, admitted or visited.

    Doctors with no activity are included, and ties share a rank.
    """
    sources = {
        "n_tests": read_input(spark, data_dir, "lab_tests")
        .select("t_id", "d_id", "p_id")
        .distinct(),
        "n_admissions": read_input(spark, data_dir, "admissions"),
        "n_visits": read_input(spark, data_dir, "patient_history")
        .select("ph_id", "d_id", "p_id")
        .distinct(),
    }
    codes = {name: code for code, name in enumerate(sources)}
    encounters = union_all(
        df.selectExpr("d_id", "p_id", f"{codes[name]} AS duty")
        for name, df in sources.items()
    )
    per_patient = crosstab(encounters, ["d_id", "p_id"], "duty", codes)
    agg_exprs = [
        *[F.sum(name).alias(name) for name in sources],
        count("p_id").alias("n_patients"),
    ]
    doctors = read_departments(spark, data_dir, "doctors").fillna(
        UNKNOWN_LABEL, "department"
    )
    with Staging(spark) as stage:
        workloads = stage(
            doctors.join(
                per_patient.groupBy("d_id").agg(*agg_exprs), "d_id", "left"
            ).fillna(0)
        )
        return materialize(
            rank_by_count(
                workloads, "department", "n_patients", "department_rank", stage
            )
        )


def department_capacity(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_POLICY.patients_per_doctor
) -> DataFrame:
    """Count each department's patients, staff, catalog tests and rooms, and derive its capacity metrics.

    `n_pairs` is the number of possible doctor-nurse teams. `shortfall` is the number of patients over capacity, given
    `cap` patients per doctor.
    """
    tables = {
        "n_patients": "patients",
        "n_doctors": "doctors",
        "n_nurses": "nurses",
        "n_tests": "test_catalog",
        "n_rooms": "rooms",
    }
    sources = {
        count_col: read_departments(spark, data_dir, table)
        for count_col, table in tables.items()
    }
    return join_counts(sources, "department").withColumns(
        {
            "n_pairs": col("n_doctors") * col("n_nurses"),
            "shortfall": greatest(col("n_patients") - col("n_doctors") * cap, lit(0)),
        }
    )
