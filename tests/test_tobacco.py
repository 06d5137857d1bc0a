"""Check the tobacco study's significance tests and models against reference formulas on the full dataset."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, collect_sorted_rows, write_inputs
from wardflow.operators.cohorts import mann_whitney, one_way_anova
from wardflow.plans import tobacco
from wardflow.sources.editions import read_published

SCHOOLS = ["Middle School", "High School"]


def read_survey(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/tobacco_survey.parquet")


def read_valid_responses(data_dir: str) -> pd.DataFrame:
    return read_survey(data_dir).query("0 <= days_used <= 30")


def reference_mann_whitney(first: pd.Series, second: pd.Series) -> tuple:
    pooled = pd.concat([first, second]) + 0.0
    n1 = len(first)
    n2 = len(second)
    n = len(pooled)
    ties = pooled.value_counts().astype(float)
    u = pooled.rank().iloc[:n1].sum() - n1 * (n1 + 1) / 2
    z = (u - n1 * n2 / 2) / math.sqrt(
        n1 * n2 / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
    )
    return n1, n2, u, z, math.erfc(abs(z) / math.sqrt(2))


def reference_f_upper_tail(f: float, df1: int, df2: int) -> float:
    """Integrate the beta density numerically, using a trigonometric substitution to keep the integrand smooth."""
    angle = np.linspace(math.atan(math.sqrt(df1 * f / df2)), math.pi / 2, 1_000_001)
    scale = 2 * math.exp(
        math.lgamma((df1 + df2) / 2) - math.lgamma(df1 / 2) - math.lgamma(df2 / 2)
    )
    return scale * np.trapezoid(
        np.sin(angle) ** (df1 - 1) * np.cos(angle) ** (df2 - 1), angle
    )


def reference_anova(responses: pd.DataFrame, group_col: str) -> tuple:
    means = responses.groupby(group_col).days_used.transform("mean")
    ss_between = ((means - responses.days_used.mean()) ** 2).sum()
    ss_within = ((responses.days_used - means) ** 2).sum()
    df1 = responses[group_col].nunique() - 1
    df2 = len(responses) - responses[group_col].nunique()
    f = ss_between / df1 / (ss_within / df2)
    return (
        len(responses),
        df1,
        df2,
        ss_between,
        ss_within,
        f,
        reference_f_upper_tail(f, df1, df2),
    )


def split_by_school(responses: pd.DataFrame) -> list[pd.Series]:
    return [responses[responses.cohort == school].days_used for school in SCHOOLS]


def make_samples_df(spark, *groups):
    return spark.createDataFrame(
        [(i, value) for i, group in enumerate(groups) for value in group],
        "g int, x int",
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ([1, 2, 2, 3, None], [2, 3, 4, 5], (4, 4, 2.5, -1.637187, 0.101591)),
        ([3, 3], [3], (2, 1, 1.0, None, None)),
        ([1, 2], [], (2, 0, None, None, None)),
        ([], [], (0, 0, None, None, None)),
    ],
)
def test_mann_whitney_examples(spark, first, second, expected):
    result_df = mann_whitney(
        make_samples_df(spark, first, second), "x", col("g") == 0, col("g") == 1
    )
    assert_same_rows(result_df.collect(), [expected], tolerance=1e-5)


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        ([[1, 2, 3], [4, 5, 6], [7, 8, 9]], (9, 2, 6, 54.0, 6.0, 27.0, 0.001)),
        ([[1, 1], [2, 2]], (4, 1, 2, 1.0, 0.0, None, None)),
        ([[1], [2]], (2, 1, 0, 0.5, 0.0, None, None)),
        ([[1, 2]], (2, 0, 1, 0.0, 0.5, None, None)),
    ],
)
def test_anova_examples(spark, groups, expected):
    assert_same_rows(
        one_way_anova(make_samples_df(spark, *groups), "g", "x").collect(), [expected]
    )


def test_mann_whitney_by_year(spark, data_dir):
    expected = [
        (year, *reference_mann_whitney(*split_by_school(group)))
        for year, group in read_valid_responses(data_dir).groupby("survey_year")
    ]
    assert_same_rows(tobacco.mann_whitney_by_year(spark, data_dir).collect(), expected)


def test_mann_whitney_nicotine(spark, data_dir):
    responses = read_survey(data_dir).query("0 <= nicotine_mg < inf")
    samples = [
        responses[responses.survey_year.between(start, start + 3)].nicotine_mg
        for start in (2010, 2014)
    ]
    assert_same_rows(
        tobacco.mann_whitney_nicotine(spark, data_dir).collect(),
        [reference_mann_whitney(*samples)],
    )


def test_anova_across_years(spark, data_dir):
    expected = [
        (cohort, *reference_anova(group, "survey_year"))
        for cohort, group in read_valid_responses(data_dir).groupby("cohort")
    ]
    assert_same_rows(
        tobacco.anova_across_years(spark, data_dir).collect(), expected, tolerance=1e-6
    )


def test_anova_year_pairs(spark, data_dir):
    responses = read_valid_responses(data_dir)
    _, _, dof, _, ss_within, _, _ = reference_anova(responses, "survey_year")
    pairs = list(combinations(responses.groupby("survey_year").days_used, 2))
    expected = []
    for (year_a, a), (year_b, b) in pairs:
        t = (b.mean() - a.mean()) / math.sqrt(
            ss_within / dof * (1 / len(a) + 1 / len(b))
        )
        expected.append(
            (
                year_a,
                year_b,
                b.mean() - a.mean(),
                t,
                min(reference_f_upper_tail(t * t, 1, dof) * len(pairs), 1.0),
            )
        )
    assert_same_rows(
        tobacco.anova_year_pairs(spark, data_dir).collect(), expected, tolerance=1e-6
    )


def test_study_publishes_exclusions_trend_and_significance_tests(
    spark, data_dir, output
):
    responses = read_valid_responses(data_dir).query(
        "cohort in @SCHOOLS and 2010 <= survey_year <= 2017"
    )
    year_samples = [
        responses[responses.survey_year == year].days_used for year in (2010, 2017)
    ]
    rank_tests = {
        "rank_cohorts": reference_mann_whitney(*split_by_school(responses)),
        "rank_years": reference_mann_whitney(*year_samples),
    }
    anovas = {
        "anova_cohorts": reference_anova(responses, "cohort"),
        "anova_years": reference_anova(responses, "survey_year"),
    }
    expected = [
        (name, n1 + n2, u, p, p < 0.05)
        for name, (n1, n2, u, _, p) in rank_tests.items()
    ]
    expected += [(name, n, f, p, p < 0.05) for name, (n, *_, f, p) in anovas.items()]
    assert_same_rows(
        tobacco.tobacco_study(spark, data_dir, output.path).collect(),
        expected,
        tolerance=1e-6,
    )

    published = read_published(output)
    assert sum(row.n_rows for row in published["exclusions"].collect()) == len(
        read_survey(data_dir)
    ) - len(responses)
    means = (
        responses.groupby(["cohort", "survey_year"])
        .days_used.agg(["size", "mean"])
        .reset_index()
    )
    assert_same_rows(
        published["trend"].drop("mean_change").collect(), means.itertuples(index=False)
    )


def test_study_returns_four_null_results_for_empty_input(spark, empty_dir):
    assert [
        row[1:] for row in collect_sorted_rows(tobacco.tobacco_study(spark, empty_dir))
    ] == [(0, None, None, None)] * 4


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, data_dir, configure
):
    groups = dict(
        list(
            read_valid_responses(data_dir)
            .query("cohort in @SCHOOLS")
            .groupby(["cohort", "survey_year"])
            .days_used
        )
    )
    intervals = collect_sorted_rows(tobacco.bootstrap_cohort_means(spark, data_dir))
    assert [row[:2] for row in intervals] == sorted(groups)
    for cohort, year, n, mean, low, high in intervals:
        days = groups[cohort, year]
        assert (n, mean) == (len(days), pytest.approx(days.mean()))
        assert days.min() <= low <= high <= days.max()
        assert [low, high] == pytest.approx(
            [mean - 1.96 * days.sem(), mean + 1.96 * days.sem()], abs=0.75 * days.sem()
        )
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_rows(tobacco.bootstrap_cohort_means(spark, data_dir))
        == intervals
    )


def test_odds_ratios_maximize_likelihood(spark, data_dir):
    responses = read_valid_responses(data_dir).query(
        "cohort in @SCHOOLS and sex in ['Female', 'Male']"
    )
    design_matrix = pd.DataFrame(
        {
            "intercept": 1,
            "year": responses.survey_year - 2010,
            "high_school": responses.cohort == "High School",
            "male": responses.sex == "Male",
        }
    ).astype(float)
    estimates = tobacco.tobacco_use_odds(spark, data_dir).collect()
    log_odds = design_matrix @ pd.Series(
        {row.term: math.log(row.odds_ratio) for row in estimates}
    )
    gradient = design_matrix.T @ (
        (responses.days_used > 0) - 1 / (1 + np.exp(-log_odds))
    )
    assert {row.n for row in estimates} == {
        len(responses)
    } and gradient.abs().max() < 1e-7


@pytest.mark.parametrize(
    ("years", "outcomes", "has_fit"),
    [
        pytest.param(
            [2010, 2011, 2017], lambda year, sex: [0, 1], True, id="mixed everywhere"
        ),
        pytest.param(
            [2010, 2011, 2017],
            lambda year, sex: [0] * 500 + [year == 2011],
            True,
            id="users in one year",
        ),
        pytest.param([], lambda year, sex: [0, 1], False, id="no rows"),
        pytest.param([2012], lambda year, sex: [0, 1], False, id="one year"),
        pytest.param([2010, 2011], lambda year, sex: [0], False, id="no users"),
        pytest.param(
            [2010, 2011],
            lambda year, sex: [0, sex == "Male"],
            False,
            id="no female users",
        ),
        pytest.param(
            [2010, 2011, 2012],
            lambda year, sex: [year > 2010, year > 2011],
            False,
            id="split at one year",
        ),
    ],
)
def test_odds_ratios_are_null_iff_no_unique_finite_fit_exists(
    spark, tmp_path, years, outcomes, has_fit
):
    students = [
        (year, school, sex)
        for year in years
        for school in SCHOOLS
        for sex in ("Female", "Male")
    ]
    responses = [
        (*student, int(outcome))
        for student in students
        for outcome in outcomes(student[0], student[2])
    ]
    rows = [(i, i, 1, *response, 0.0, 1.0) for i, response in enumerate(responses)]
    input_dir = write_inputs(tmp_path, tobacco_survey=rows)
    assert [
        row.odds_ratio is not None
        for row in tobacco.tobacco_use_odds(spark, input_dir).collect()
    ] == [has_fit] * 4
