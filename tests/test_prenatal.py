"""Test the prenatal risk scorecard on all point combinations and edge cases. All answers are synthetic."""

from collections import Counter
from itertools import product

from tests.support import noon, collect_sorted_rows, write_inputs
from wardflow.plans import prenatal
from wardflow.sources.inputs import INPUT_SCHEMAS
from wardflow.sources.tables import Table

ZERO_RISK_ANSWERS = {
    "p_id": None,
    "submitted_at": noon(1),
    "sex": "Female",
    "height_cm": 165,
    "weight_kg": 60,
    "age": 30,
    "q4": "No",
    "q5": "More than 1 year ago / Never",
    "q6": "Yes, definitely",
    "q7": "No / No Partner",
    "q8": "N/A",
    "q9": "No",
    "q10": [],
}
ANSWERS_BY_POINTS = [
    {20: {"q4": "Yes"}},
    {
        10: {"q5": "3 to 12 months ago"},
        25: {"q5": "Less than 3 months ago"},
        40: {"q5": "Currently a regular drinker"},
    },
    {10: {"q6": "Unsure / Difficult"}, 20: {"q6": "No, I need help"}},
    {
        5: {"q7": "Yes", "q8": "Moderate (8–14 drinks)"},
        10: {"q7": "Yes", "q8": "Heavy (15+ drinks)"},
    },
    {5: {"q9": "Yes"}},
    {5: {"q10": ["THC/Cannabis"]}, 10: {"q10": ["THC/Cannabis", "Tobacco/Nicotine"]}},
    {5: {"height_cm": 170, "weight_kg": 50}},
]


def make_questionnaires(*answers: dict) -> list[tuple]:
    return [
        (q_id, *(ZERO_RISK_ANSWERS | overrides).values())
        for q_id, overrides in enumerate(answers)
    ]


def run_risk_assessment(spark, *answers: dict) -> list:
    questionnaires_df = spark.createDataFrame(
        make_questionnaires(*answers), INPUT_SCHEMAS["questionnaires"]
    )
    return sorted(prenatal.assess_risk(questionnaires_df).collect())


def test_scores_all_point_combinations(spark):
    combinations = list(
        product(*[[(0, {}), *factor.items()] for factor in ANSWERS_BY_POINTS])
    )
    answers = [
        {name: value for _, overrides in combo for name, value in overrides.items()}
        for combo in combinations
    ]
    assessments = run_risk_assessment(spark, *answers)
    for combo, row in zip(combinations, assessments, strict=True):
        raw_score = min(sum(points for points, _ in combo), 100)
        assert (row.raw_score, row.score, row.errors) == (
            raw_score,
            max(raw_score / 10, 1.0),
            [],
        )
        assert row.advice.endswith(prenatal.DISCLAIMER)
    assert Counter((row.color, row.label) for row in assessments) == {
        ("green", "Low Risk"): 145,
        ("yellow", "Moderate Risk"): 422,
        ("red", "High Risk"): 297,
    }


def test_edge_case_answers_score_zero(spark):
    rounds_up_to_normal_bmi = {"height_cm": 174, "weight_kg": 56}
    assessments = run_risk_assessment(
        spark,
        {"q8": "Heavy (15+ drinks)"},
        rounds_up_to_normal_bmi,
        {"q4": "yes"},
        {"q10": None},
    )
    assert [(row.raw_score, row.errors) for row in assessments] == [
        (0, []),
        (0, []),
        (0, ["q4"]),
        (0, []),
    ]


def test_bmi_matches_python_rounding_for_all_valid_heights_and_weights(spark):
    measurements_df = spark.range(251 * 300).selectExpr(
        "int(id % 251) AS h", "int(id div 251) + 1 AS w"
    )
    for height, weight, bmi in measurements_df.select(
        "h", "w", prenatal.bmi("h", "w")
    ).collect():
        assert bmi == (round(weight / (height / 100) ** 2, 2) if height else 0.0)


def test_rejected_forms_have_reason_and_no_score(spark, tmp_path, output):
    folder = write_inputs(
        tmp_path,
        questionnaires=make_questionnaires(
            {"height_cm": 0}, {"weight_kg": 301}, {"weight_kg": None}
        ),
    )
    assessments_df = prenatal.assess_prenatal_risk(spark, folder, output.path)
    assert collect_sorted_rows(assessments_df) == [
        (q_id, False, *[None] * 6) for q_id in range(3)
    ]
    assert dict(
        Table(output / "risk_assessments").read().select("q_id", "refusal").collect()
    ) == {
        0: "height_cm must be from 1 to 250",
        1: "weight_kg must be from 1 to 300",
        2: "weight_kg must be from 1 to 300",
    }
