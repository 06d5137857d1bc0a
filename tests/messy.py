"""Small synthetic input tables that cover the edge cases the schemas allow.

Each foreign key is skewed, with one value in over a third of the rows. Each feed has one heavily duplicated row, IDs
span the full bigint range, and every nullable column contains some nulls.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import day
from wardflow.plans.policy import TREATMENTS
from wardflow.plans.prenatal import FORM_RULES

EXTREME_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**53 + 2, 2**63 - 1]
DEPARTMENTS = [
    "Renal",
    " Re\tnal\r",
    "Heart",
    "Heart\n",
    "HEART",
    "Heart\u00a0",
    "Lung",
    "",
    " ",
    "(unknown)",
    "(all)",
]
RESULTS = [
    "Positive",
    "Negative",
    "Negative",
    "positive",
    "Positive ",
    "Pending",
    "",
    "x" * 101,
]
NAMES = [
    "Ada  Byrne",
    " ada byrne ",
    "ADA BYRNE",
    "Ada\tByrne",
    "Émile Roux",
    "ÉMILE ROUX",
    "山田",
    "",
    " ",
    "😀" * 100,
]
BAD_DATES = [
    *["", "soon", "2025-02-30", "0000-01-01"],
    *["2025-1-5", "05/01/2025", " 2025-01-05", "2025-01-05\n", "2025-01-05T"],
]
NOTES = [
    "Routine Checkup",
    "General Consultation",
    "EMERGENCY VISIT after routine checkup",
    "nonemergency visitor",
    "routine  checkup",
    'said "no",\r\nthen left\r',
    " padded ",
    "\\N",
    "",
    "é" * 5000 + " general consultation",
]
CSV_FIELDS = {
    "id": [
        "1",
        "2",
        "3",
        "007",
        "7",
        "-4",
        "+5",
        " 6",
        "",
        "9223372036854775807",
        "9223372036854775808",
        "٣",
    ],
    "int": ["30", "-1", "", "2147483648", "1.5", "1.", "x"],
    "date": ["2025-01-05", "1500-03-01", "", "2025-02-30", "2025-1-5"],
    "text": ["Renal", " Re\tnal", "Renal\r", '"Heart', "", " ", "é" * 100, "é" * 101],
}
CSV_LAYOUTS = {
    "patient": ["id", "text", "int", "text", "date", "text"],
    "doctor": ["id", "text", "text", "text"],
    "nurse": ["id", "text", "text", "text"],
    "test": ["id", "text", "text", "text"],
    "room": ["id", "int", "int", "text"],
    "labtest": ["id", "id", "id", "id", "date", "text"],
    "prescription": ["id", "id", "id", "int", "int"],
}


def generate_messy_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def pick(values):
        """Return a random value, skewed toward the first and occasionally null."""
        return rng.choices([values[0], rng.choice(values), None], [38, 57, 5])[0]

    def make_ids(n: int) -> list[int]:
        return [*range(1, n + 1), *EXTREME_IDS]

    def random_date() -> date | None:
        return pick(
            [
                day(60),
                *[day(number) for number in range(-8, 100, 2)],
                date(2023, 12, 31),
                date(2026, 1, 1),
            ]
        )

    def random_timestamp() -> datetime:
        """Return a random timestamp, sometimes one that falls in a daylight saving time gap."""
        timestamp = datetime(2024, 12, 20) + timedelta(
            microseconds=rng.randrange(10**13)
        )
        return rng.choice([datetime(2025, 3, 9, 2, 30), timestamp, timestamp])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_stay_dates() -> list[str | None]:
        start = random_date() or day(60)
        date_strings = [
            str(start),
            str(
                start
                + timedelta(days=rng.choice([-3, -1, 0, 1, 1, 2, 2, 3, 4, 6, 9, 45]))
            ),
        ]
        return [
            value if rng.random() < 0.93 else rng.choice([None, *BAD_DATES])
            for value in date_strings
        ]

    def make_questionnaire(q_id: int) -> tuple:
        options = {
            rule.column: [*rule.options[::-1], "yes"]
            for rule in FORM_RULES
            if hasattr(rule, "options")
        }
        measurements = (
            pick([174, 0, 1, 160, 170, 250, 251]),
            pick([56, 0, 1, 50, 72, 300, 301]),
            pick([25, -1, 0, 19, 40, 101]),
        )
        substances = pick([rng.choices([*options["q10"], None], k=rng.randrange(4))])
        answers = [pick(options[f"q{number}"]) for number in range(4, 10)]
        return (
            q_id,
            pick(p_ids),
            random_timestamp(),
            pick(options["sex"]),
            *measurements,
            *answers,
            substances,
        )

    def make_survey_response(response_id: int) -> tuple:
        edge_case_floats = [-9.0, -0.0, float("nan"), float("inf")]
        return (
            response_id,
            pick(make_ids(90)),
            pick([1, 2]),
            rng.choice([2009, 2010, 2010, 2011, 2012, 2014, 2016, 2017, 2018]),
            pick(
                [
                    "High School",
                    "Middle School",
                    "Middle School",
                    "high school",
                    "(unknown)",
                ]
            ),
            pick(["Female", "Male", "Male", "male"]),
            pick([0, -9, 1, 2, 5, 30, 31, 99]),
            pick([0.0, *edge_case_floats, *[rng.expovariate(0.1) for _ in range(12)]]),
            pick([20.5, 0.0, *edge_case_floats, 3.25, 70.0, 110.0]),
        )

    def make_csv_line(kind: str) -> str:
        choices = [CSV_FIELDS[field_type] for field_type in CSV_LAYOUTS[kind]]
        fields = [
            values[0] if rng.random() < 0.75 else rng.choice(values)
            for values in choices
        ]
        if rng.random() < 0.5:
            fields[0] = str(rng.randrange(400, 1000))
        line = rng.choices(
            [",".join(fields), ",".join(fields[:-1]), ",".join([*fields, ""]), ""],
            [85, 5, 5, 5],
        )[0]
        return line + rng.choice(["", "\r"])

    p_ids, d_ids, n_ids, l_ids, room_ids = (
        make_ids(n) + [777, 778] for n in (150, 25, 25, 16, 20)
    )
    treatable_tests = [rule.test_name for rule in TREATMENTS]
    test_names = [
        treatable_tests[2],
        *treatable_tests,
        "influenza",
        "Influenza B",
        "t" * 301,
    ]
    codes = ["001-1", "01-1", "002-2", "", "9" * 51]
    birthdates = [
        date(1990, 5, 5),
        date(1900, 1, 1),
        date(2030, 1, 1),
        date(1991, 12, 31),
    ]
    file_kinds = [kind for kind in CSV_LAYOUTS for _ in range(3)]
    return {
        "patients": [
            (
                p_id,
                pick(NAMES),
                pick([35, -1, 0, 17, 18, 33, 64, 65, 100, 999]),
                pick(["Female", "Male", "(all)", "not recorded"]),
                pick(birthdates),
                pick(DEPARTMENTS),
            )
            for p_id in make_ids(150)
        ],
        "doctors": [
            (d_id, pick(NAMES), pick(DEPARTMENTS), pick(["desk", "c" * 51]))
            for d_id in make_ids(25)
        ],
        "nurses": [
            (n_id, pick(NAMES), pick(DEPARTMENTS), pick(["desk", "c" * 50]))
            for n_id in make_ids(25)
        ],
        "test_catalog": [
            (l_id, pick(codes), pick(test_names), pick(DEPARTMENTS))
            for l_id in make_ids(16)
        ],
        "rooms": [
            (room_id, pick([1, 2]), pick([1, 2]), pick(DEPARTMENTS))
            for room_id in make_ids(20)
        ],
        "lab_tests": add_duplicates(
            [
                (
                    t_id,
                    pick(p_ids),
                    pick(d_ids),
                    pick(l_ids),
                    random_date(),
                    pick(RESULTS),
                    random_timestamp(),
                )
                for t_id in make_ids(500)
            ]
        ),
        "drugs": [
            (
                c_id,
                pick(p_ids),
                pick(codes),
                pick(["Tamiflu", "tamiflu", "", "Ａ", "😀"]),
                pick(codes),
                pick(RESULTS),
            )
            for c_id in make_ids(150)
        ],
        "admissions": [
            (
                a_id,
                pick(p_ids),
                pick(d_ids),
                pick(n_ids),
                pick([*room_ids, *[None] * 12]),
                *make_stay_dates(),
            )
            for a_id in make_ids(500)
        ],
        "patient_history": add_duplicates(
            [
                (
                    ph_id,
                    pick(p_ids),
                    pick(d_ids),
                    pick(n_ids),
                    pick(NOTES),
                    random_date(),
                    random_timestamp(),
                )
                for ph_id in make_ids(250)
            ]
        ),
        "questionnaires": add_duplicates(
            [make_questionnaire(q_id) for q_id in make_ids(400)]
        ),
        "tobacco_survey": [
            make_survey_response(response_id) for response_id in make_ids(900)
        ],
        "csv_lines": [
            (
                file_id,
                line_no,
                kind,
                ("\ufeff" if line_no == 1 and file_id % 2 else "")
                + make_csv_line(kind),
            )
            for file_id, kind in enumerate(file_kinds)
            for line_no in range(
                2 if file_id % 5 == 0 else 1, rng.choice([2, 30, 60]) + 1
            )
        ],
    }
