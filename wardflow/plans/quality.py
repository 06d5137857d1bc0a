"""Data quality checks on the raw tables. Each returns the violating rows, so an empty result means the check passed.

An input with a missing column fails the check, since reading that column as nulls would hide any violations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from wardflow.functions.columns import all_not_null
from wardflow.functions.dates import REPORTING_QUARTER
from wardflow.functions.rules import first_match
from wardflow.functions.text import normalize_name
from wardflow.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    check_types,
)
from wardflow.operators.counting import count_having, crosstab
from wardflow.operators.intervals import find_runs_above_limit
from wardflow.operators.joins import lookup_join, union_all
from wardflow.operators.skew import KeySample
from wardflow.plans.policy import DEFAULT_POLICY, MAX_AGE
from wardflow.plans.views import (
    select_departments,
    filter_positive_tests,
    with_stay_dates,
)
from wardflow.sources.deliveries import line_content
from wardflow.sources.inputs import read_verified
from wardflow.sources.schema import ADMISSIONS, DIMENSIONS, DRUGS, HISTORY, LAB_TESTS


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting and missing primary keys in the feeds and the archived CSV files.

    A key with more than one distinct row is a conflict. In a CSV file, the key is the text before the first comma.
    """
    violations = []
    for name in ("lab_tests", "patient_history", "questionnaires"):
        feed = read_verified(spark, data_dir, name)
        key = feed.columns[0]
        feed_violations = check_primary_key(feed, key)
        violations.append(
            feed_violations.selectExpr(
                f"'{name}' AS source_name", f"string({key}) AS key_text", "*"
            ).drop(key)
        )

    lines = (
        read_verified(spark, data_dir, "csv_lines")
        .filter("line_no != 1")
        .withColumn("record", line_content())
    )
    records = lines.selectExpr(
        "concat('csv:', kind) AS source_name",
        "nullif(substring_index(record, ',', 1), '') AS key_text",
        "record",
    )
    return union_all(
        [*violations, check_primary_key(records, ["source_name", "key_text"])]
    ).fillna("", "key_text")


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact tables with no matching patient, doctor, nurse, test or room.

    Each dimension is joined once, to the union of the fact tables that reference it. Deduplication happens after the
    join, when only the few orphans remain.
    """
    facts = {
        spec: read_verified(spark, data_dir, spec.name)
        for spec in (LAB_TESTS, ADMISSIONS, HISTORY)
    }
    orphans = []
    for parent in DIMENSIONS:
        references = union_all(
            df.selectExpr(
                f"'{spec.name}' AS table_name", f"{spec.key} AS row_id", parent.key
            )
            for spec, df in facts.items()
            if parent.key in spec.foreign_keys
        )
        unmatched = check_foreign_key(
            references, read_verified(spark, data_dir, parent.name), parent.key
        )
        orphans.append(
            unmatched.withColumnRenamed(parent.key, "missing_id").withColumn(
                "column_name", lit(parent.key)
            )
        )
    by_missing_id = union_all(orphans).groupBy(
        "table_name", "column_name", "missing_id"
    )
    return by_missing_id.agg(
        count_distinct("row_id").alias("n_rows"), F.min("row_id").alias("first_row_id")
    )


def declared_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate the column lengths and types declared in the warehouse schema."""
    violations = [
        check_types(read_verified(spark, data_dir, spec.name), spec).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in (*DIMENSIONS, LAB_TESTS, DRUGS, ADMISSIONS, HISTORY)
    ]
    return union_all(violations).distinct()


def department_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions whose doctor, nurse or room is outside the patient's department.

    An unknown id or a null department on either side is not a mismatch; `foreign_key_orphans` reports unknown ids.
    """
    admissions = read_verified(spark, data_dir, "admissions").select(
        ADMISSIONS.key, *ADMISSIONS.foreign_keys
    )
    enriched = admissions
    key_sample = KeySample(admissions, *ADMISSIONS.foreign_keys)
    for key, parent in ADMISSIONS.foreign_keys.items():
        departments = select_departments(
            read_verified(spark, data_dir, parent)
        ).withColumnRenamed("department", f"{key}_department")
        enriched = lookup_join(enriched, departments, key, sample_from=key_sample)
    party_structs = [
        struct(
            lit(party).alias("party"),
            col(key).alias("party_id"),
            col("p_id_department").alias("patient_department"),
            col(f"{key}_department").alias("party_department"),
        )
        for party, key in {"doctor": "d_id", "nurse": "n_id", "room": "room_id"}.items()
    ]
    return enriched.select("a_id", inline(array(*party_structs))).filter(
        "patient_department != party_department"
    )


def staff_over_cap(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_POLICY.patients_per_doctor
) -> DataFrame:
    """List the doctors and nurses who have more than `cap` patients in any one duty.

    Counts distinct patients across all dates, including ids that are missing from the dimension tables.
    """
    duty_sources = {
        "test_doctor": ("lab_tests", "d_id"),
        "admission_nurse": ("admissions", "n_id"),
        "visit_doctor": ("patient_history", "d_id"),
        "visit_nurse": ("patient_history", "n_id"),
    }
    encounters = union_all(
        read_verified(spark, data_dir, table).selectExpr(
            f"'{duty}' AS duty", f"{staff_col} AS staff_id", "p_id"
        )
        for duty, (table, staff_col) in duty_sources.items()
    )
    caseloads = encounters.filter(all_not_null("staff_id", "p_id")).distinct()
    return count_having(caseloads, ["duty", "staff_id"], cap + 1, "n_patients")


def patient_age_conflicts(
    spark: SparkSession, data_dir: str, year: int = REPORTING_QUARTER.first.year
) -> DataFrame:
    """Find patients with an out-of-range age, a future birth year, or an age and birthdate more than a year apart."""
    age = col("age")
    implied_age = col("implied_age")
    problem = first_match(
        [
            (~age.between(0, MAX_AGE), "age_out_of_range"),
            (implied_age < 0, "future_birth"),
            (~age.between(implied_age - 1, implied_age + 1), "age_mismatch"),
        ]
    )
    patients = read_verified(spark, data_dir, "patients").withColumn(
        "implied_age", year - F.year("birthdate")
    )
    return patients.select(
        "p_id", "age", "implied_age", problem.alias("problem")
    ).filter(all_not_null("problem"))


def duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients registered under multiple ids, matching on birthdate and name (ignoring case and extra spaces).

    Each duplicate gets its group's lowest id as `master_id`. Records with a blank name or null birthdate never match.
    """
    match_keys = ["name", "birthdate"]
    patients = read_verified(spark, data_dir, "patients").withColumn(
        "name", normalize_name("patient_name")
    )
    candidates = patients.select("p_id", *match_keys).filter(
        "name != '' AND birthdate IS NOT NULL"
    )
    match_groups = candidates.groupBy(match_keys).agg(
        F.min("p_id").alias("master_id"), count("*").alias("n_records")
    )
    return lookup_join(
        candidates, match_groups.filter("n_records > 1"), match_keys, "inner"
    ).drop(*match_keys)


def reconcile_positives_with_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile positive results with pharmacy records per patient and LOINC code, for codes present in `drugs`.

    Returns the pairs whose counts differ: a positive with no drug, a drug with no positive, or unequal nonzero counts.
    """
    drugs = read_verified(spark, data_dir, "drugs").select("p_id", "loinc")
    catalog = read_verified(spark, data_dir, "test_catalog").select("l_id", "loinc")
    tests_with_drugs = catalog.join(
        drugs.select("loinc").distinct(), "loinc", "left_semi"
    )
    positive_tests = filter_positive_tests(
        read_verified(spark, data_dir, "lab_tests")
    ).select("t_id", "p_id", "l_id")
    results = (
        lookup_join(positive_tests, tests_with_drugs, "l_id", "inner")
        .drop("l_id")
        .distinct()
    )

    records = union_all(
        [
            results.withColumn("is_drug", lit(False)),
            drugs.withColumn("is_drug", lit(True)),
        ]
    )
    group_keys = ["p_id", "loinc"]
    counts = crosstab(
        records.filter(all_not_null(*group_keys)),
        group_keys,
        "is_drug",
        {"n_positive": False, "n_drugs": True},
    )
    finding_rules = [
        (col("n_drugs") == 0, "no_drug"),
        (col("n_positive") == 0, "no_positive"),
    ]
    return counts.filter("n_positive != n_drugs").withColumn(
        "finding", first_match(finding_rules, "count_differs")
    )


def double_booked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a patient has overlapping stays, which would be double-counted in billing and occupancy."""
    return find_runs_above_limit(
        with_stay_dates(read_verified(spark, data_dir, "admissions")), "p_id", limit=1
    )
