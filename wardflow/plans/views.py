"""Shared views over the input tables.

The feeds contain duplicates, and rows with the same id are identical. Jobs therefore project the id and the few columns
they need before calling `distinct`, which keeps the shuffled rows small and removes most duplicates map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wardflow.functions.columns import with_pushdown_barrier, all_not_null
from wardflow.functions.parsing import try_parse_date
from wardflow.functions.rules import map_values
from wardflow.functions.text import clean_text, tag_keywords
from wardflow.operators.intervals import END_COL, START_COL
from wardflow.operators.selection import deduplicate_rows
from wardflow.plans.policy import NEGATIVE, POSITIVE, TREATMENTS, VISIT_TYPES, Treatment
from wardflow.sources.inputs import read_input


def select_deduplicated(df: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Select `columns`, which must include the id, without duplicate rows. Only feeds need a shuffle to deduplicate."""
    is_feed = "recorded_at" in df.columns or "submitted_at" in df.columns
    return (
        deduplicate_rows(df.select(*columns), df.columns[0])
        if is_feed
        else df.select(*columns)
    )


def select_departments(dimension: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select a dimension's id (its first column), its cleaned department and any `keep` columns that exist."""
    extra_columns = [name for name in keep if name in dimension.columns]
    return dimension.select(
        dimension.columns[0],
        clean_text("department").alias("department"),
        *extra_columns
    )


def select_non_null_departments(dimension: DataFrame) -> DataFrame:
    """Apply `select_departments` to the rows with a non-null department."""
    return select_departments(dimension.filter(all_not_null("department")))


def read_departments(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and apply `select_departments`."""
    return select_departments(read_input(spark, data_dir, name))


def with_stay_dates(admissions: DataFrame) -> DataFrame:
    """Parse the admission and discharge dates. Values that are not valid dates in exact yyyy-MM-dd form become null."""
    return _with_parsed_date(_with_parsed_date(admissions, START_COL), END_COL)


def read_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the admissions with a parseable admission date, dropping the discharge date column."""
    return _with_parsed_date(
        read_input(spark, data_dir, "admissions").drop(END_COL), START_COL
    ).filter(all_not_null(START_COL))


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the admissions whose admission and discharge dates are both parseable."""
    return with_stay_dates(read_input(spark, data_dir, "admissions")).filter(
        all_not_null(START_COL, END_COL)
    )


def filter_positive_tests(lab_tests: DataFrame) -> DataFrame:
    """Keep the lab tests whose result is exactly Positive."""
    return lab_tests.filter(col("test_result") == POSITIVE)


def filter_conclusive_tests(lab_tests: DataFrame) -> DataFrame:
    """Keep the lab tests whose result is exactly Positive or Negative, and add an `is_positive` flag."""
    result = col("test_result")
    return lab_tests.filter(result.isin(POSITIVE, NEGATIVE)).withColumn(
        "is_positive", result == POSITIVE
    )


def result_count_aggregates() -> list[Column]:
    """Return the `positive` and `negative` count aggregates for the output of `filter_conclusive_tests`."""
    return [
        count_if("is_positive").alias("positive"),
        count_if(~col("is_positive")).alias("negative"),
    ]


def get_treatable_tests(
    catalog: DataFrame, treatments: Sequence[Treatment] = TREATMENTS
) -> DataFrame:
    """Return `l_id`, `loinc`, `drug_name`, `ndc_code` and `price` for the catalog entries that have a treatment."""
    treatment_columns = [
        map_values(
            "test_name", {rule.test_name: getattr(rule, name) for rule in treatments}
        ).alias(name)
        for name in ("drug_name", "ndc_code", "price")
    ]
    treatable = catalog.filter(
        col("test_name").isin([rule.test_name for rule in treatments])
    )
    return treatable.select("l_id", "loinc", *treatment_columns)


def visit_tags() -> Column:
    """Return an array column of the visit types mentioned in `note`."""
    return tag_keywords("note", VISIT_TYPES)


def _with_parsed_date(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, with_pushdown_barrier(try_parse_date(column)))
