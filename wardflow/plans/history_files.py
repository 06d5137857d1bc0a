"""Load the visit history from daily deliveries of well-formed CSV files. Each delivery is loaded all-or-nothing."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    regexp_extract,
    when,
)

from wardflow.functions.columns import all_not_null
from wardflow.functions.parsing import (
    parse_error_message,
    parse_strict,
    parse_date,
    try_parse_date,
)
from wardflow.operators.constraints import type_problem
from wardflow.operators.joins import union_all
from wardflow.operators.selection import first_per_key
from wardflow.sources.csv_files import find_layouts
from wardflow.sources.schema import HISTORY
from wardflow.sources.scratch import Staging
from wardflow.sources.tables import Table, resolve_output_folder

logger = logging.getLogger(__name__)


def load_history_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the visit history with the deliveries in a landing folder, mapping columns by each file's header.

    A delivery is a folder whose name ends in its date, yyyy-MM-dd. Any unparseable date or id, malformed record or
    missing column fails the whole delivery, and the file, column and value are recorded in `patient_history_failures`.
    The other deliveries still load. A note delivered more than once keeps its earliest `delivery_date`.
    """
    output = resolve_output_folder(spark, output_dir)
    with Staging(spark) as stage:
        records = stage(_read_records(spark, landing_dir))
        message = F.min(concat_ws(": ", "file", "problem")).alias("message")
        failures = (
            records.filter(all_not_null("problem"))
            .groupBy("delivery_date")
            .agg(message)
        )
        # Safe to collect: there is at most one failure row per calendar day.
        errors_by_date = dict(
            Table(output / f"{HISTORY.name}_failures")
            .replace(failures)
            .read()
            .collect()
        )
        for delivery_date, reason in errors_by_date.items():
            logger.warning(
                "The delivery of %s was not loaded: %s", delivery_date, reason
            )

        valid = records.filter(
            all_not_null("delivery_date")
            & ~col("delivery_date").isin([*filter(None, errors_by_date)])
        )
        id_casts = {
            field.name: parse_strict(field.name, "bigint")
            for field in HISTORY.fields
            if field.data_type == "bigint"
        }
        typed = valid.withColumns({**id_casts, "note_date": parse_date("note_date")})
        notes = first_per_key(
            typed.drop("file", "problem"),
            HISTORY.key,
            ["delivery_date", *HISTORY.columns],
        )
        return (
            Table(output / HISTORY.name)
            .replace(notes.select(*HISTORY.columns, "delivery_date"))
            .read()
        )


def _read_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all records as strings with `file`, `delivery_date` and `problem`, plus one error row per invalid header."""
    layouts = find_layouts(spark, landing_dir)
    header_errors = [
        {
            "file": file,
            "problem": f"the header has no column {', '.join(missing_columns)}",
        }
        for layout in layouts
        if (missing_columns := layout.missing(HISTORY.columns))
        for file in layout.files
    ]
    schema = ", ".join(
        f"{name} string" for name in (*HISTORY.columns, "file", "problem")
    )
    layout_dfs = [
        layout.read(spark, HISTORY.columns, "PERMISSIVE")
        .withColumn("problem", _validation_error())
        .drop("broken")
        for layout in layouts
        if not layout.missing(HISTORY.columns)
    ]
    records = union_all(
        [spark.createDataFrame(header_errors, schema).coalesce(1), *layout_dfs]
    )
    dated_records = records.withColumn(
        "delivery_date", try_parse_date(regexp_extract("file", r"(.{10})/[^/]*\z", 1))
    )
    missing_date_error = when(
        isnull("delivery_date"), "its folder is not named after a date"
    )
    return dated_records.withColumn("problem", coalesce("problem", missing_date_error))


def _validation_error() -> Column:
    parse_errors = [
        when(
            type_problem(field).isNotNull(),
            parse_error_message(field.name, field.data_type),
        )
        for field in HISTORY.fields
        if field.data_type != "string"
    ]
    field_count_error = when(
        isnotnull("broken"), "a record does not have as many fields as the header"
    )
    return coalesce(
        field_count_error,
        *parse_errors,
        when(isnull(HISTORY.key), f"{HISTORY.key} is empty"),
    )
