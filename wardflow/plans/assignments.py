"""Build the fact tables for lab tests, prescriptions, drugs, admissions and visits.

The `build_*` functions take and return DataFrames. They generate a random date, result, quantity or note only if the
input lacks that column, and are deterministic for a given seed. Rows that exceed a cap are dropped, never reassigned.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, isnotnull, when

from wardflow.functions.columns import all_not_null
from wardflow.functions.dates import clamp_stay
from wardflow.functions.draws import (
    DEFAULT_SEED,
    seeded_choice,
    seeded_date,
    seeded_int,
)
from wardflow.operators.constraints import (
    enforce_key_constraints,
    with_foreign_key_violation,
)
from wardflow.operators.intervals import END_COL, START_COL
from wardflow.operators.joins import lookup_join
from wardflow.operators.matching import assign_random_candidates, sample_candidates
from wardflow.operators.numbering import assign_shuffled_ids
from wardflow.operators.selection import (
    sample_k_per_key,
    first_per_key,
    sample_one_per_key,
)
from wardflow.operators.skew import KeySample
from wardflow.operators.vacancy import pick_free_room
from wardflow.plans.policy import DEFAULT_POLICY, CarePolicy
from wardflow.plans.views import (
    select_departments,
    filter_positive_tests,
    read_stays,
    get_treatable_tests,
)
from wardflow.sources.files import Folder
from wardflow.sources.inputs import read_input, read_parent_tables
from wardflow.sources.schema import (
    ADMISSIONS,
    DRUGS,
    HISTORY,
    LAB_TESTS,
    PRESCRIPTIONS,
    TableSpec,
)
from wardflow.sources.scratch import Stage, Staging
from wardflow.sources.tables import (
    TableMetadata,
    Table,
    resolve_output_folder,
    get_quarantine_table,
)

Dimensions = Mapping[str, DataFrame]


def sample_doctors_and_tests(
    dimensions: Dimensions, stage: Stage, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each patient a random `d_id` and `l_id` from their department.

    If the department has no doctor or no test, `eligible` is false and both ids are null.
    """
    patients_df = select_departments(
        dimensions["patients"], keep=["test_date", "test_result"]
    )
    candidate_dfs = {
        "d_id": select_departments(dimensions["doctors"]),
        "l_id": select_departments(dimensions["test_catalog"]),
    }
    assigned_df = assign_random_candidates(
        patients_df, candidate_dfs, "department", "p_id", seed, stage
    )
    is_eligible = isnotnull("d_id") & isnotnull("l_id")
    id_cols = [when(is_eligible, col(name)).alias(name) for name in ("d_id", "l_id")]
    return assigned_df.select(
        *patients_df.columns, is_eligible.alias("eligible"), *id_cols
    )


def build_lab_tests(
    assignments_df: DataFrame,
    policy: CarePolicy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one lab test per eligible patient from `sample_doctors_and_tests`, up to the per-doctor cap."""
    capped_df = sample_k_per_key(
        assignments_df.filter("eligible"),
        "d_id",
        "p_id",
        policy.patients_per_doctor,
        "lab.cap",
        seed,
    )
    generated_cols = {
        "test_date": seeded_date("lab.date", ["p_id"], policy.period, seed),
        "test_result": seeded_choice("lab.result", ["p_id"], policy.result_odds, seed),
    }
    return _add_missing_columns(
        assign_shuffled_ids(capped_df, "p_id", "t_id", seed), generated_cols
    ).select(LAB_TESTS.columns)


def find_treatable_results(
    lab_tests: DataFrame, catalog_df: DataFrame, policy: CarePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the distinct positive results of treatable tests, joined to their treatments."""
    treatments_df = get_treatable_tests(catalog_df, policy.treatments)
    positive_df = filter_positive_tests(lab_tests).drop("test_date", "recorded_at")
    key_sample = KeySample(positive_df, "l_id")
    # Deduplicate before joining the treatments to avoid shuffling their text columns.
    treatable = lookup_join(
        positive_df, treatments_df.select("l_id"), "l_id", "left_semi", key_sample
    ).distinct()
    return lookup_join(treatable, treatments_df, "l_id", "inner", key_sample)


def build_prescriptions(
    treatable: DataFrame, policy: CarePolicy = DEFAULT_POLICY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a priced prescription for each row from `find_treatable_results`."""
    quantity = seeded_int(
        "prescription.quantity", ["t_id"], 1, policy.max_quantity, seed
    )
    numbered_df = assign_shuffled_ids(treatable, "t_id", "r_id", seed)
    return _add_missing_columns(numbered_df, {"quantity": quantity}).select(
        "t_id", *PRESCRIPTIONS.columns
    )


def build_drugs(treatable: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build a record with the drug and package code for each row from `find_treatable_results`."""
    return assign_shuffled_ids(treatable, "t_id", "c_id", seed).select(
        "t_id", *DRUGS.columns
    )


def build_admission_requests(
    lab_tests: DataFrame,
    dimensions: Dimensions,
    stage: Stage,
    policy: CarePolicy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one request per patient with a positive test. The nurse and dates are null if no nurse was assigned.

    Each nurse is paired with a sample of the patients whose doctor is in the nurse's department. Dates are generated
    per pair, and the pair with the earliest admission is kept for each patient.
    """
    positive_df = (
        filter_positive_tests(lab_tests)
        .filter(all_not_null("p_id", "test_date"))
        .select("t_id", "p_id", "d_id", "test_date")
    )
    with_department_df = lookup_join(
        positive_df, select_departments(dimensions["doctors"]), "d_id", "inner"
    )
    sampled_df = sample_one_per_key(
        with_department_df, "p_id", "t_id", "admission.test", seed
    )
    cases_df = stage(sampled_df.join(dimensions["patients"], "p_id", "left_semi"))

    def jitter_test_date(tag: str) -> Column:
        return date_add("test_date", seeded_int(tag, ["p_id", "n_id"], 0, 1, seed))

    stay_days = seeded_choice(
        "admission.days", ["p_id", "n_id"], policy.stay_days_odds, seed
    )
    start = jitter_test_date("admission.start")
    end = date_add(jitter_test_date("admission.end"), stay_days)
    admission_date, discharge_date = clamp_stay(
        start, end, policy.period, policy.max_stay_days
    )

    nurses_df = select_departments(dimensions["nurses"])
    pairs_df = sample_candidates(
        nurses_df,
        cases_df,
        "department",
        "n_id",
        "p_id",
        policy.patients_per_nurse,
        seed,
        stage,
    )
    with_dates_df = pairs_df.select(
        "p_id", "n_id", admission_date.alias(START_COL), discharge_date.alias(END_COL)
    )
    earliest_df = first_per_key(with_dates_df, "p_id", [START_COL, "n_id"])
    return cases_df.select("p_id", "t_id", "d_id", "department").join(
        earliest_df, "p_id", "left"
    )


def build_admissions(
    requests_df: DataFrame,
    dimensions: Dimensions,
    stays_df: DataFrame | None,
    stage: Stage,
    policy: CarePolicy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build an admission for each row from `build_admission_requests` with a nurse and a free room given `stays_df`."""
    rooms_df = select_departments(dimensions["rooms"])
    with_room_df = pick_free_room(
        requests_df.filter(all_not_null("n_id")),
        rooms_df,
        stays_df,
        "p_id",
        policy.stays_per_room,
        seed,
        stage,
    )
    return assign_shuffled_ids(stage(with_room_df), "p_id", "a_id", seed).select(
        ADMISSIONS.columns
    )


def build_visits(
    lab_tests: DataFrame,
    dimensions: Dimensions,
    stage: Stage,
    policy: CarePolicy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
    one_per_patient: bool = False,
) -> DataFrame:
    """Build the visit history by sampling tests per doctor, then sampling those per nurse within each department."""
    tests_df = lab_tests.select("t_id", "p_id", "d_id").filter(
        all_not_null("p_id", "d_id")
    )
    valid_df = lookup_join(
        tests_df.distinct(),
        dimensions["patients"].select("p_id"),
        "p_id",
        "left_semi",
        sample_from=tests_df,
    )
    capped_df = sample_k_per_key(
        valid_df, "d_id", "t_id", policy.patients_per_doctor, "visit.cap", seed
    ).drop("slot")
    candidates_df = stage(
        capped_df.join(select_departments(dimensions["doctors"]), "d_id")
    )

    nurses_df = select_departments(dimensions["nurses"], keep=["note", "note_date"])
    visits_df = sample_candidates(
        nurses_df,
        candidates_df,
        "department",
        "n_id",
        "t_id",
        policy.patients_per_nurse,
        seed,
        stage,
    )
    if one_per_patient:
        visits_df = sample_one_per_key(
            visits_df, "p_id", ["n_id", "slot"], "visit.only", seed
        )
    generated_cols = {
        "note": seeded_choice("visit.note", ["n_id", "slot"], policy.visit_odds, seed),
        "note_date": seeded_date("visit.date", ["n_id", "slot"], policy.period, seed),
    }
    numbered_df = _add_missing_columns(
        assign_shuffled_ids(stage(visits_df), ["n_id", "slot"], "ph_id", seed),
        generated_cols,
    )
    return numbered_df.select(
        "n_id",
        "slot",
        "department",
        "ph_id",
        "t_id",
        "p_id",
        "d_id",
        "note",
        "note_date",
    )


def write_validated_table(
    df: DataFrame,
    spec: TableSpec,
    dimensions: Dimensions,
    output_folder: Folder,
    notes: TableMetadata | None = None,
) -> Table:
    """Write a table and publish it only if its primary and foreign keys are valid. Audit counts go in its metadata."""
    return Table(output_folder / spec.name).replace(
        df,
        notes,
        audit=lambda written_df: enforce_key_constraints(written_df, spec, dimensions),
    )


def assign_lab_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    policy: CarePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign each patient one doctor and one test from their department, with a cap on patients per doctor.

    Writes the new lab tests and returns all patients. `t_id` is null for unassigned patients.
    """
    dimensions = read_parent_tables(spark, data_dir, LAB_TESTS)
    output_folder = resolve_output_folder(spark, output_dir)
    with Staging(spark) as stage:
        assignments_df = (
            Table(output_folder / "lab_test_draws")
            .replace(sample_doctors_and_tests(dimensions, stage, seed))
            .read()
        )
    lab_tests = write_validated_table(
        build_lab_tests(assignments_df, policy, seed),
        LAB_TESTS,
        dimensions,
        output_folder,
    ).read()
    return assignments_df.join(lab_tests.drop("d_id", "l_id"), "p_id", "left")


def derive_prescriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    policy: CarePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write a priced prescription for every positive result of a treatable test.

    Results with an unknown patient or doctor are quarantined.
    """
    dimensions = read_parent_tables(spark, data_dir, LAB_TESTS)
    output_folder = resolve_output_folder(spark, output_dir)
    lab_tests = read_input(spark, data_dir, "lab_tests")
    treatable = find_treatable_results(
        lab_tests, dimensions["test_catalog"], policy
    ).select("t_id", "p_id", "d_id", "price")
    with Staging(spark) as stage:
        checked_df = stage(
            with_foreign_key_violation(
                treatable, PRESCRIPTIONS, dimensions, sample_from=lab_tests
            )
        )
        rejected_df = checked_df.withColumnRenamed("parent_fault", "reason").filter(
            all_not_null("reason")
        )
        get_quarantine_table(output_folder, PRESCRIPTIONS.name).replace(rejected_df)
        prescriptions_df = build_prescriptions(
            checked_df.filter("parent_fault IS NULL"), policy, seed
        )
        return (
            Table(output_folder / PRESCRIPTIONS.name).replace(prescriptions_df).read()
        )


def derive_drugs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    policy: CarePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the drug and its package code for every positive result of a treatable test."""
    lab_tests = read_input(spark, data_dir, "lab_tests")
    catalog_df = read_input(spark, data_dir, "test_catalog")
    with Staging(spark) as stage:
        drugs_df = build_drugs(
            stage(find_treatable_results(lab_tests.drop("d_id"), catalog_df, policy)),
            seed,
        )
        return (
            Table(resolve_output_folder(spark, output_dir) / DRUGS.name)
            .replace(drugs_df)
            .read()
        )


def assign_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    policy: CarePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign each patient who tested positive at most one stay, with a nurse, dates and a free room.

    Writes the new admissions and returns all such patients. `a_id` is null if no nurse or no room was assigned.
    """
    dimensions = read_parent_tables(spark, data_dir, ADMISSIONS)
    output_folder = resolve_output_folder(spark, output_dir)
    with Staging(spark) as stage:
        requests_df = build_admission_requests(
            read_input(spark, data_dir, "lab_tests"), dimensions, stage, policy, seed
        )
        requests_df = (
            Table(output_folder / "admission_requests").replace(requests_df).read()
        )
        admissions_df = build_admissions(
            requests_df, dimensions, read_stays(spark, data_dir), stage, policy, seed
        )
        admissions_df = write_validated_table(
            admissions_df, ADMISSIONS, dimensions, output_folder
        ).read()
    return requests_df.drop("department").join(
        admissions_df.select("p_id", "room_id", "a_id"), "p_id", "left"
    )


def assign_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    policy: CarePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write a visit history built from the lab tests, with caps on tests per doctor and visits per nurse."""
    dimensions = read_parent_tables(spark, data_dir, HISTORY)
    with Staging(spark) as stage:
        visits_df = build_visits(
            read_input(spark, data_dir, "lab_tests"), dimensions, stage, policy, seed
        )
        return write_validated_table(
            visits_df, HISTORY, dimensions, resolve_output_folder(spark, output_dir)
        ).read()


def _add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    return df.select(
        "*",
        *[
            value.alias(name)
            for name, value in defaults.items()
            if name not in df.columns
        ]
    )
