"""Train, save and apply the lead propensity model."""

import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.dates import DateRange
from adfunnel.models import propensity
from adfunnel.operators.traffic import filter_paid_traffic
from adfunnel.session import run_concurrently
from adfunnel.sources.store import Store, Table
from adfunnel.sources.warehouse import Sources

log = logging.getLogger(__name__)

JOB = "lead_propensity"
SCORES = Table(
    "visit_scores",
    "date date, client_id string, visit_id bigint, has_lead boolean, score double",
)


def load_model(store: Store) -> PipelineModel:
    """Load the model most recently saved by `train_and_score`."""
    return PipelineModel.load(store.path("models", JOB))


def train_and_score(
    sources: Sources,
    store: Store,
    scored_dates: DateRange,
    rules: FunnelRules = FUNNEL_RULES,
    campaign_codes: int = propensity.CAMPAIGN_CODES,
    max_iterations: int = propensity.MAX_ITERATIONS,
) -> propensity.EvaluationMetrics:
    """Train on the paid visits before `scored_dates` and score those within that range.

    The model, its convergence status, the scores and the holdout evaluation metrics are all persisted in the store.
    """
    visits_df = filter_paid_traffic(
        sources.visits(["adview_count", "lead_count", "save_count"]), rules.channels
    )
    features_df = propensity.build_visit_features(visits_df, campaign_codes)
    model = propensity.train(
        features_df.filter(col("date") < scored_dates.first), max_iterations
    )
    if not (converged := propensity.has_converged(model)):
        log.warning(
            "The propensity model had not converged after %d iterations", max_iterations
        )
    scores_df = propensity.score(model, features_df.filter(scored_dates.covers()))
    save_model = partial(model.write().overwrite().save, store.path("models", JOB))
    run_concurrently(
        store.spark, [save_model, partial(store.replace, SCORES, scores_df)]
    )

    metrics = propensity.evaluate(store.read(SCORES))
    date_fields = {
        "scored_from": scored_dates.first,
        "scored_through": scored_dates.last,
    }
    store.record(
        JOB,
        converged=converged,
        campaign_codes=campaign_codes,
        **date_fields,
        **metrics._asdict(),
    )
    log.info("Scored %d visits: log loss %s, area under the ROC curve %s", *metrics)
    return metrics
