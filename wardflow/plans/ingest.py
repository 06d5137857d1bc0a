"""Ingest delivered CSV files into stored tables.

Each line goes to either its target table or the adjacent `<name>_quarantine` table, with its file, line number and
rejection reason. Loaders take lines from `wardflow.sources.deliveries`, so they work for a landing folder or the archive.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
)

from wardflow.concurrency import run_concurrently
from wardflow.functions.columns import all_not_null
from wardflow.functions.parsing import DECIMAL_PATTERN, try_parse_integer
from wardflow.functions.rules import first_match
from wardflow.functions.text import clean_text
from wardflow.operators.constraints import with_foreign_key_violation
from wardflow.operators.joins import lookup_join, materialize_for_lookup, union_all
from wardflow.operators.selection import first_per_key
from wardflow.sources.csv_files import load_with_inferred_schema
from wardflow.sources.deliveries import (
    LINE_COLUMNS,
    read_archived_lines,
    read_landing_lines,
    line_fields,
    parse_lines,
    refused_lines,
)
from wardflow.sources.files import Folder
from wardflow.sources.inputs import read_dimension, read_input, read_parent_tables
from wardflow.sources.schema import (
    CATALOG,
    DOCTORS,
    LAB_TESTS,
    NURSES,
    PATIENTS,
    PRESCRIPTIONS,
    ROOMS,
    TableSpec,
)
from wardflow.sources.scratch import Stage, Staging
from wardflow.sources.tables import Table, resolve_output_folder, get_quarantine_table


def load_dimension(lines: DataFrame, spec: TableSpec, output: Folder) -> DataFrame:
    """Overwrite a table that has no foreign keys with the delivered lines, and return the stored result.

    Valid lines with identical values are deduplicated. If a key's valid lines conflict, all of them are rejected.
    """
    with Staging(output.spark) as stage:
        parsed = stage(_parse_and_clean(lines, spec))
        records = stage(_deduplicate_by_key(parsed, spec))
        get_quarantine_table(output, spec.name).replace(
            _get_quarantined_lines(parsed, records, spec, stage)
        )
        return (
            Table(output / spec.name).replace(_get_accepted_rows(records, spec)).read()
        )


def load_facts(
    lines: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], output: Folder
) -> DataFrame:
    """Overwrite a fact table with the delivered lines that pass foreign key checks.

    Returns the load receipt: one row per valid, non-conflicting key, with a `status` of `loaded` or the missing parent.
    """
    with Staging(output.spark) as stage:
        parsed = stage(_parse_and_clean(lines, spec))
        validated = _check_foreign_keys(
            _deduplicate_by_key(parsed, spec), spec, parents, parsed
        )
        records = _receipt(spec, output).replace(validated).read()
        get_quarantine_table(output, spec.name).replace(
            _get_quarantined_lines(parsed, records, spec, stage)
        )
    Table(output / spec.name).replace(_get_accepted_rows(records, spec))
    return _with_status(records, spec, "loaded")


def append_facts(
    lines: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], output: Folder
) -> DataFrame:
    """Append the delivered lines that have a new primary key and valid foreign keys to a stored fact table.

    Files already appended with the same content are skipped. In other files, keys already in the table are rejected
    as `existing_key`. Returns the load receipt of the last append that had new files, in which accepted rows have the
    `status` `appended`.
    """
    table = Table(output / spec.name)
    file_log = Table(output / f"{spec.name}_files")
    append_no = table.notes.get("appends", 0) + 1
    with Staging(output.spark) as stage:
        parsed = stage(_parse_and_clean(lines, spec))
        checksum = bit_xor(xxhash64("line_no", "line_text")).alias("checksum")
        files = parsed.groupBy(col("file_id").cast("string").alias("file")).agg(
            checksum
        )
        files = files.withColumn("append_no", lit(append_no))
        if append_no > 1:
            # The log is written before the rows, so an entry is committed only once table metadata records its append.
            committed_files = file_log.read().filter(col("append_no") < append_no)
            new_files = stage(
                files.join(committed_files, ["file", "checksum"], "left_anti")
            )
            if new_files.isEmpty():
                return _with_status(_receipt(spec, output).read(), spec, "appended")
            parsed = stage(
                parsed.join(
                    new_files, col("file_id").cast("string") == col("file"), "left_semi"
                )
            )
            files = committed_files.unionByName(new_files)

        existing_keys = _get_matching_stored_rows(table, parsed, spec).select(
            spec.key, lit("existing_key").alias("_stored")
        )
        incoming = _deduplicate_by_key(parsed, spec).join(
            existing_keys, spec.key, "left"
        )
        incoming = incoming.withColumn("fault", coalesce("fault", "_stored")).drop(
            "_stored"
        )
        records = (
            _receipt(spec, output)
            .replace(_check_foreign_keys(incoming, spec, parents, parsed))
            .read()
        )
        get_quarantine_table(output, spec.name).upsert(
            _get_quarantined_lines(parsed, records, spec, stage), ["file_id", "line_no"]
        )
        file_log.replace(files)
    table.append(_get_accepted_rows(records, spec), notes={"appends": append_no})
    return _with_status(records, spec, "appended")


def upsert_dimension(lines: DataFrame, spec: TableSpec, output: Folder) -> DataFrame:
    """Upsert the last valid line for each key into a stored table, replacing any existing row in full.

    Files are ordered by id or path, and only changed rows are written. Returns the merged table with each row's
    `outcome`: `inserted`, `updated` or `unchanged`.
    """
    table = Table(output / spec.name)
    outcome = first_match(
        [(isnull("_stored"), "inserted"), (col("_stored") != _values(spec), "updated")]
    )
    with Staging(output.spark) as stage:
        parsed = stage(_parse_and_clean(lines, spec))
        get_quarantine_table(output, spec.name).upsert(
            refused_lines(parsed), ["file_id", "line_no"]
        )

        latest = first_per_key(
            parsed.filter("reason IS NULL"),
            spec.key,
            [desc("file_id"), desc("line_no")],
        )
        existing = _get_matching_stored_rows(table, parsed, spec).select(
            spec.key, _values(spec).alias("_stored")
        )
        with_outcome = latest.join(existing, spec.key, "left").select(
            *spec.columns, outcome.alias("outcome")
        )
        changes = (
            _receipt(spec, output)
            .replace(with_outcome.filter(all_not_null("outcome")))
            .read()
        )
    merged = table.upsert(changes, spec.key).read()
    return merged.join(changes.select(spec.key, "outcome"), spec.key, "left").fillna(
        "unchanged", "outcome"
    )


def load_patient_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load patient files from a landing folder into a typed, cleaned patient table."""
    return load_dimension(
        read_landing_lines(spark, landing_dir),
        PATIENTS,
        resolve_output_folder(spark, output_dir),
    )


def load_test_catalog_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load test catalog files from a landing folder, keeping medical codes as strings."""
    return load_dimension(
        read_landing_lines(spark, landing_dir),
        CATALOG,
        resolve_output_folder(spark, output_dir),
    )


def load_room_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load room files from a landing folder into a typed, cleaned room table."""
    return load_dimension(
        read_landing_lines(spark, landing_dir),
        ROOMS,
        resolve_output_folder(spark, output_dir),
    )


def load_staff_files(
    spark: SparkSession, doctor_dir: str, nurse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load doctor and nurse files into their respective tables, and return the union as one staff list."""
    output = resolve_output_folder(spark, output_dir)

    def load_staff(staff_kind: str, landing_dir: str, spec: TableSpec) -> DataFrame:
        staff = load_dimension(
            read_landing_lines(spark, landing_dir), spec, output
        ).select(lit(staff_kind), "*")
        return staff.toDF(
            "staff_kind", "staff_id", "staff_name", "department", "contact"
        )

    tasks = [
        partial(load_staff, "doctor", doctor_dir, DOCTORS),
        partial(load_staff, "nurse", nurse_dir, NURSES),
    ]
    return union_all(run_concurrently(spark, tasks))


def load_prescription_files(
    spark: SparkSession, data_dir: str, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load prescription files from a landing folder, validated against the patients and doctors in `data_dir`."""
    parents = read_parent_tables(spark, data_dir, PRESCRIPTIONS)
    return load_facts(
        read_landing_lines(spark, landing_dir),
        PRESCRIPTIONS,
        parents,
        resolve_output_folder(spark, output_dir),
    )


def append_lab_test_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append lab result files from `landing_dir`, or the archive by default, to the stored lab tests table.

    If the table does not exist, it is initialized with the distinct rows of the lab tests input.
    """
    output = resolve_output_folder(spark, output_dir)
    table = Table(output / LAB_TESTS.name)
    if not table.exists():
        table.replace(
            read_input(spark, data_dir, LAB_TESTS.name)
            .select(LAB_TESTS.columns)
            .distinct()
        )
    lines = (
        read_landing_lines(spark, landing_dir)
        if landing_dir
        else read_archived_lines(spark, data_dir, "labtest")
    )
    return append_facts(
        lines, LAB_TESTS, read_parent_tables(spark, data_dir, LAB_TESTS), output
    )


def upsert_patient_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert new and corrected patients from `landing_dir`, or the archive by default, into the stored patients table.

    If the table does not exist, it is initialized from the patients input.
    """
    output = resolve_output_folder(spark, output_dir)
    table = Table(output / PATIENTS.name)
    if not table.exists():
        table.replace(read_dimension(spark, data_dir, PATIENTS.name))
    lines = (
        read_landing_lines(spark, landing_dir)
        if landing_dir
        else read_archived_lines(spark, data_dir, "patient")
    )
    return upsert_dimension(lines, PATIENTS, output)


def import_csv_table(
    spark: SparkSession, csv_dir: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Import well-formed CSV files with no declared schema as table `name`, using their header and inferred types."""
    return (
        Table(resolve_output_folder(spark, output_dir) / name)
        .replace(load_with_inferred_schema(spark, csv_dir))
        .read()
    )


def infer_csv_schemas(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Infer each delivered file's schema: its header columns and the narrowest type that fits each column's values.

    Reads `landing_dir`, or the archive by default. Lines whose field count differs from the header's are ignored.
    All files are profiled in one pass: statistics are grouped by field count (`width`), then joined to the header.
    """
    lines = (
        read_landing_lines(spark, landing_dir)
        if landing_dir
        else read_input(spark, data_dir, "csv_lines")
    )

    def explode_fields(df: DataFrame, output_col: str) -> DataFrame:
        split_lines = df.select("file_id", line_fields().alias("fields")).withColumn(
            "width", size("fields")
        )
        return split_lines.select(
            "file_id", "width", posexplode("fields").alias("position", output_col)
        )

    value = nullif("text", lit(""))
    profiles = (
        explode_fields(lines.filter("line_no != 1"), "text")
        .groupBy("file_id", "width", "position")
        .agg(
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_empty"),
            count(try_parse_integer(value)).alias("n_integers"),
            bool_and(value.rlike(DECIMAL_PATTERN)).alias("numeric"),
        )
    )
    headers = lines.filter("line_no = 1").withColumn(
        "line_text", regexp_replace("line_text", "\\A\ufeff", "")
    )
    is_numeric = col("numeric")
    is_integer = col("n_integers") == col("n_values")
    columns = explode_fields(headers, "column_name").join(
        profiles, ["file_id", "width", "position"], "left"
    )
    return columns.select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        "column_name",
        first_match(
            [(is_numeric & is_integer, "bigint"), (is_numeric, "double")], "string"
        ).alias("inferred_type"),
        "n_values",
        "n_empty",
    ).fillna(0, ["n_values", "n_empty"])


def _parse_and_clean(lines: DataFrame, spec: TableSpec) -> DataFrame:
    parsed = parse_lines(lines, spec)
    return (
        parsed.withColumn("department", clean_text("department"))
        if "department" in spec.columns
        else parsed
    )


def _values(spec: TableSpec) -> Column:
    return struct(spec.columns[1:])


def _get_matching_stored_rows(
    table: Table, parsed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the stored rows with a delivered key. A small delivery's keys are broadcast, avoiding a table shuffle."""
    return table.read().join(parsed.select(spec.key).distinct(), spec.key, "left_semi")


def _deduplicate_by_key(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate valid lines to one record per key, setting `fault` if their values conflict."""
    valid = parsed.filter("reason IS NULL")
    min_max = valid.groupBy(spec.key).agg(
        F.min(_values(spec)).alias("low"), F.max(_values(spec)).alias("high")
    )
    return min_max.select(
        spec.key,
        "low.*",
        when(col("low") != col("high"), "conflicting_key").alias("fault"),
    )


def _check_foreign_keys(
    records: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    parsed: DataFrame,
) -> DataFrame:
    validated = with_foreign_key_violation(records, spec, parents, sample_from=parsed)
    return validated.withColumn("fault", coalesce("fault", "parent_fault")).drop(
        "parent_fault"
    )


def _receipt(spec: TableSpec, output: Folder) -> Table:
    """Return the load receipt table, which records the last load's outcome for each key."""
    return Table(output / f"{spec.name}_receipt")


def _get_accepted_rows(records: DataFrame, spec: TableSpec) -> DataFrame:
    return records.filter("fault IS NULL").select(spec.columns)


def _with_status(
    records: DataFrame, spec: TableSpec, accepted_status: str
) -> DataFrame:
    with_status = records.select(
        *spec.columns, coalesce("fault", lit(accepted_status)).alias("status")
    )
    return with_status.filter("status != 'conflicting_key'")


def _get_quarantined_lines(
    parsed: DataFrame, records: DataFrame, spec: TableSpec, stage: Stage
) -> DataFrame:
    """Return the invalid lines, plus the valid lines of every record rejected with a `fault`."""
    rejected_keys = materialize_for_lookup(
        records.filter(all_not_null("fault")).select(spec.key, "fault"), stage
    )
    flagged_lines = lookup_join(
        parsed.select(*LINE_COLUMNS, spec.key, "reason"), rejected_keys, spec.key
    )
    return refused_lines(
        flagged_lines.withColumn("reason", coalesce("reason", "fault"))
    )
