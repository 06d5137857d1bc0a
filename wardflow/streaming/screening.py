"""Streaming job that scores submitted questionnaires. The score is educational and is not a diagnosis."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.columns import all_not_null
from wardflow.plans.prenatal import assess_risk
from wardflow.sources.files import Folder
from wardflow.sources.tables import Table
from wardflow.streaming.runner import append_sink, deduplicate_stream, start


def score_questionnaires(
    forms: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Append each form once, either to `risk_scores` with its score or to `refused_forms` with a rejection reason."""

    def select_scored_forms(batch: DataFrame) -> DataFrame:
        return batch.filter("refusal IS NULL").drop("refusal")

    def select_rejected_forms(batch: DataFrame) -> DataFrame:
        return batch.filter(all_not_null("refusal")).selectExpr(
            "q_id", "p_id", "refusal AS reason"
        )

    scores_df = deduplicate_stream(
        assess_risk(forms).select("q_id", "p_id", "raw_score", "label", "refusal")
    )
    sinks = [
        append_sink(Table(output / "risk_scores"), select_scored_forms),
        append_sink(Table(output / "refused_forms"), select_rejected_forms),
    ]
    return start(scores_df, sinks, every)
