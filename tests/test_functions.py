"""Tests for the column expression helpers."""

import math
from collections import Counter
from datetime import date

import pytest
import xxhash
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.support import day
from wardflow.functions import dates, distributions, draws, parsing, rules, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column `x` maps each key of `cases` to its value."""

    def assert_maps(expression, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        )
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_maps


def test_clean_text_removes_control_characters_and_trims_only_spaces(check):
    cases = {
        " Neph\trology \r": "Nephrology",
        "\r A  b\n": "A  b",
        "A\u00a0": "A\u00a0",
        " \t": "",
        None: None,
    }
    check(text.clean_text("x"), cases)
    check(text.clean_text(text.clean_text("x")), cases)


def test_normalize_name_lowercases_and_collapses_spaces_but_preserves_accents(check):
    check(
        text.normalize_name("x"),
        {" ÉMILE   Roux ": "émile roux", "Emile\tRoux": "emile\troux"},
    )


def test_tag_keywords_returns_distinct_tags_in_keyword_order(check):
    cases = {
        "BLUE, then red, then blue": ["Red", "Blue"],
        "bored": ["Red"],
        "other": [],
        "": [],
        None: [],
    }
    check(text.tag_keywords("x", ["Red", "Blue"]), cases)


def test_try_parse_date_accepts_only_valid_dates_in_exact_format(check):
    invalid = [
        "2025-02-29",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T00",
        "2025",
        "0000-01-01",
        "",
        None,
    ]
    check(
        parsing.try_parse_date("x"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_date_raises_on_invalid_input_but_allows_null(check):
    check(parsing.parse_date("x"), {"2025-01-05": day(5), None: None})
    with pytest.raises(SparkRuntimeException, match="05/01/2025"):
        check(parsing.parse_date("x"), {"05/01/2025": None})


def test_try_parse_accepts_only_in_range_ascii_integers(check):
    invalid = ["2147483648", "+5", " 5", "5.0", "1e3", "-", "٣", "5\n", ""]
    check(
        parsing.try_parse("x", "int"),
        {
            "007": 7,
            "-2147483648": -(2**31),
            "0" * 30 + "1": 1,
            **dict.fromkeys(invalid),
        },
    )


def test_period_labels(check):
    trimesters = {
        date(2024, 1, 15): "2025-1",
        day(40): "2025-2",
        date(2025, 12, 1): "2025-3",
        None: None,
    }
    check(dates.trimester_label("x"), trimesters, "date")
    check(dates.month_label("x"), {date(2024, 12, 31): "2024-12", None: None}, "date")
    check(dates.week_start("x"), {day(5): date(2024, 12, 30), day(6): day(6)}, "date")


@pytest.mark.parametrize(
    ("stay", "closed_out", "strict"),
    [
        ((83, 84), (83, 84), (83, 84)),
        ((84, 85), (84, 90), (84, 85)),
        ((10, 20), (10, 16), (10, 16)),
        ((-1, 10), (1, 5), (1, 7)),
        ((91, 93), (91, 90), (90, 90)),
        ((33, 32), (33, 32), (33, 33)),
    ],
)
def test_clamp_stay(spark, stay, closed_out, strict):
    start, end = (lit(day(number)) for number in stay)
    clamped = spark.range(1).select(
        *dates.clamp_stay(start, end), *dates.clamp_stay(start, end, mode="strict")
    )
    assert tuple(clamped.first()) == tuple(map(day, closed_out + strict))


def test_clamp_stay_propagates_nulls(spark):
    assert tuple(
        spark.range(1).select(*dates.clamp_stay(lit(day(3)), lit(None))).first()
    ) == (None, None)


def test_first_matching_rule_takes_precedence(check):
    price = rules.first_match(
        [(col("x").like("%HIV%"), 120), (col("x").like("%Ethanol%"), 110)], default=50
    )
    check(price, {"Ethanol or HIV": 120, "Ethanol": 110, "hiv": 50, None: 50})


def test_value_mapping_and_bucketing(check):
    check(rules.map_values("x", {"a": 1}, default=0), {"a": 1, "A": 0, None: 0})
    check(rules.map_values("x", {}, default=0), {"a": 0})
    check(
        rules.bucketize("x", [33, 64], "lmh"),
        {33: "l", 34: "m", 64: "m", 65: "h", None: None},
        "int",
    )
    check(
        rules.range_label("x", [(0, 17), (18, 39)], "?"),
        {-1: "?", 17: "0-17", 18: "18-39", None: "?"},
        "int",
    )


def test_seeded_hash_matches_xxh64_of_seed_tag_and_key(check):
    def expected_hash(key: int) -> int:
        return (
            xxhash.xxh64_intdigest(
                key.to_bytes(8, "little", signed=True),
                xxhash.xxh64_intdigest("7|tag", 42),
            )
            >> 1
        )

    check(
        draws.seeded_hash("tag", ["x"], seed=7),
        {key: expected_hash(key) for key in (-5, 0, 2**62)},
        "bigint",
    )


def test_seeded_samples_match_expected_distribution_and_are_independent(spark):
    n = 54_000
    weights = {"a": 3, "b": 2, "never": 0, "c": 4}
    samples_df = spark.range(n).select(
        draws.seeded_choice("note", ["id"], weights),
        draws.seeded_int("quantity", ["id"], 1, 3),
        draws.seeded_date("date", ["id"], dates.Period(day(1), day(2))),
    )
    counts = Counter(map(tuple, samples_df.collect()))
    expected = {
        (note, q, day(d)): n * weights[note] / 54
        for note in "abc"
        for q in (1, 2, 3)
        for d in (1, 2)
    }
    assert counts.keys() == expected.keys()
    assert all(
        abs(counts[cell] - mean) < 4 * math.sqrt(mean)
        for cell, mean in expected.items()
    )


def test_tail_probabilities(check):
    x, approx = col("x"), pytest.approx
    far_tail = approx(math.erfc(30 / math.sqrt(2)), rel=1e-12, abs=0)
    normal_cases = {
        0.0: 1.0,
        -1.959964: approx(0.05, rel=1e-6),
        30.0: far_tail,
        None: None,
    }
    check(distributions.normal_two_sided_p_value(x), normal_cases, "double")
    check(
        distributions.f_upper_tail(x, lit(2), lit(6)),
        {27.0: approx(0.001), 0.0: 1.0, None: None},
        "double",
    )
    check(
        distributions.t_two_sided_p_value(x, lit(10)),
        {-2.228139: approx(0.05, rel=1e-5)},
        "double",
    )
    check(
        distributions.clamp_p_value(x),
        {1e-301: 0.0, 0.2: 0.2, 3.0: 1.0, None: None},
        "double",
    )
