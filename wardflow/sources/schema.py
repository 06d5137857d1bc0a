"""Schemas of the ten hospital warehouse tables: columns, string length limits and keys."""

from dataclasses import dataclass


class SchemaMismatchError(ValueError):
    """Raised when an input is missing a declared column or a column has the wrong type."""


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is in code points; `parent` is the table that a foreign key references."""

    name: str
    data_type: str
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Fields are listed in file order, and the first is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Map each foreign key column to its parent table. A foreign key is named after its parent's primary key."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


def _table(name: str, primary_key: str, *fields: Field) -> TableSpec:
    return TableSpec(name, (Field(primary_key, "bigint"), *fields))


def _string_field(name: str, max_length: int) -> Field:
    return Field(name, "string", max_length)


_DEPARTMENT_FIELD = _string_field("department", 100)
_PATIENT_FK = Field("p_id", "bigint", parent="patients")
_DOCTOR_FK = Field("d_id", "bigint", parent="doctors")
_NURSE_FK = Field("n_id", "bigint", parent="nurses")
_TEST_FK = Field("l_id", "bigint", parent="test_catalog")
_ROOM_FK = Field("room_id", "bigint", parent="rooms")

PATIENTS = _table(
    "patients",
    "p_id",
    _string_field("patient_name", 100),
    Field("age", "int"),
    _string_field("gender", 10),
    Field("birthdate", "date"),
    _DEPARTMENT_FIELD,
)
DOCTORS = _table(
    "doctors",
    "d_id",
    _string_field("doctor_name", 100),
    _DEPARTMENT_FIELD,
    _string_field("contact", 50),
)
NURSES = _table(
    "nurses",
    "n_id",
    _string_field("nurse_name", 100),
    _DEPARTMENT_FIELD,
    _string_field("contact", 50),
)
CATALOG = _table(
    "test_catalog",
    "l_id",
    _string_field("loinc", 50),
    _string_field("test_name", 300),
    _DEPARTMENT_FIELD,
)
ROOMS = _table(
    "rooms",
    "room_id",
    Field("floor_number", "int"),
    Field("room_number", "int"),
    _DEPARTMENT_FIELD,
)

LAB_TESTS = _table(
    "lab_tests",
    "t_id",
    _PATIENT_FK,
    _DOCTOR_FK,
    _TEST_FK,
    Field("test_date", "date"),
    _string_field("test_result", 100),
)
PRESCRIPTIONS = _table(
    "prescriptions",
    "r_id",
    _PATIENT_FK,
    _DOCTOR_FK,
    Field("quantity", "int"),
    Field("price", "int"),
)
DRUGS = _table(
    "drugs",
    "c_id",
    Field("p_id", "bigint"),
    _string_field("loinc", 50),
    _string_field("drug_name", 100),
    _string_field("ndc_code", 50),
    _string_field("test_result", 50),
)
ADMISSIONS = _table(
    "admissions",
    "a_id",
    _PATIENT_FK,
    _DOCTOR_FK,
    _NURSE_FK,
    _ROOM_FK,
    Field("admission_date", "date"),
    Field("discharge_date", "date"),
)
HISTORY = _table(
    "patient_history",
    "ph_id",
    _PATIENT_FK,
    _DOCTOR_FK,
    _NURSE_FK,
    _string_field("note", 100),
    Field("note_date", "date"),
)

DIMENSIONS = (PATIENTS, DOCTORS, NURSES, CATALOG, ROOMS)
FACTS = (LAB_TESTS, PRESCRIPTIONS, DRUGS, ADMISSIONS, HISTORY)
# Prescriptions are only derived or loaded from delivered files; the other fact tables also exist as recorded inputs.
RECORDED_FACTS = (LAB_TESTS, DRUGS, ADMISSIONS, HISTORY)
