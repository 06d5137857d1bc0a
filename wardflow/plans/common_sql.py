"""SQL fragments shared by the DuckDB reference queries. They implement the rules independently of the Spark code."""


def clean_text_sql(column: str) -> str:
    """Return SQL that removes CR, LF and tabs from a column and trims surrounding spaces."""
    return f"trim(translate({column}, chr(13) || chr(10) || chr(9), ''), ' ')"


def parse_iso_date_sql(column: str) -> str:
    """Return SQL that parses a string column strictly as yyyy-MM-dd, yielding NULL for invalid dates."""
    is_well_formed = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"(CASE WHEN {is_well_formed} THEN try_cast({column} AS DATE) END)"


def dimension(table: str) -> str:
    """Return a subquery that selects a dimension table with its `department` column cleaned."""
    return f"(SELECT * REPLACE ({clean_text_sql('department')} AS department) FROM {table})"


PATIENTS = dimension("patients")
DOCTORS = dimension("doctors")
NURSES = dimension("nurses")
ROOMS = dimension("rooms")

DISTINCT_LAB_TESTS = "(SELECT DISTINCT * FROM lab_tests)"
DISTINCT_NOTES = "(SELECT DISTINCT * FROM patient_history)"

# Admissions with the parsed admission date `a` and discharge date `d`. Stays are the rows where both are non-null.
ADMISSIONS = f"(SELECT *, {parse_iso_date_sql('admission_date')} AS a, {parse_iso_date_sql('discharge_date')} AS d FROM admissions)"
STAYS = f"(SELECT * FROM {ADMISSIONS} WHERE a IS NOT NULL AND d IS NOT NULL)"
ROOM_DAYS = f"""(
    SELECT a_id, p_id, room_id, a + unnest(range(d - a))::INT AS stay_date FROM {STAYS} WHERE room_id IS NOT NULL
)"""

TAGS = """concat_ws(' ',
    CASE WHEN note ILIKE '%general consultation%' THEN 'General Consultation' END,
    CASE WHEN note ILIKE '%routine checkup%' THEN 'Routine Checkup' END,
    CASE WHEN note ILIKE '%emergency visit%' THEN 'Emergency Visit' END
)"""

# Positive results of the five treatable tests, joined to their drug, NDC package code and price.
TREATED_TESTS = f"""(
    SELECT t.*, loinc, drug_name, ndc_code, price
    FROM {DISTINCT_LAB_TESTS} t JOIN test_catalog USING (l_id) JOIN (VALUES
        ('HIV 1+2 Ab [Presence] in Serum Plasma or Blood by Rapid Immunoassay', 'Tenofovir', '16714-0534-01', 120),
        ('Hepatitis B virus surface Ag [Presence] in Serum Plasma or Blood by Rapid Immunoassay',
            'Tenofovir', '16714-0534-01', 120),
        ('Influenza virus A RNA [Presence] in Upper Respiratory Specimen by NAA with Probe Detection',
            'Tamiflu', '00004-0800-07', 95),
        ('Amphetamines [Presence] in Urine by Screen Method', 'Lorazepam', '00641-6000-10', 70),
        ('Ethanol [Presence] in Serum or Plasma by Screen Method', 'Naltrexone', '65757-0300-01', 110)
    ) treatments(test_name, drug_name, ndc_code, price) USING (test_name)
    WHERE test_result = 'Positive'
)"""

CSV_LINES = (
    r"(SELECT *, regexp_replace(line_text, '\r\z', '') AS content FROM csv_lines)"
)
