"""Lead propensity model: predicts whether a paid visit submits a lead from its campaign and other activity.

Low scores indicate that a campaign attracts a low-intent audience. High scores with few actual leads indicate
a conversion problem.
"""

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    log1p,
    pmod,
    rint,
    when,
)

from adfunnel.functions.frames import create_literal_table
from adfunnel.functions.scalars import total
from adfunnel.session import materialize
from adfunnel.sources.schemas import VISIT_KEY

NUMERIC_FEATURES = ("searched", "viewed", "view_level", "saved", "touch_level")
SEARCH_CHANNEL = "Paid Search"
# Default number of hash buckets for campaign names, so the model size doesn't grow with their cardinality.
CAMPAIGN_CODES = 1 << 12
MAX_ITERATIONS = 100
# Precision of the normal prior on the coefficients (L2 regularisation), which shrinks small campaigns to the average.
PRIOR_PRECISION = 20.0
# Decimal places used to clip scores away from 0 and 1, and to bin them for the ROC AUC.
SCORE_PLACES = 6


class EvaluationMetrics(NamedTuple):
    """Metrics comparing scores with outcomes. A metric is None if it is undefined for the given visits."""

    visits: int
    log_loss: float | None
    area_under_curve: float | None


def build_visit_features(
    visits: DataFrame, num_campaign_buckets: int = CAMPAIGN_CODES
) -> DataFrame:
    """Aggregate to one feature row per visit. Lead counts are used only for the label `has_lead`, never as features."""

    def log_bucket(count: Column) -> Column:
        return rint(4 * log1p(greatest(count, lit(0)))) / 4

    views = total("adview_count")
    touches = visits.dropna(subset=list(VISIT_KEY)).select("*", inline_outer("touches"))
    return touches.groupBy(*VISIT_KEY).agg(
        (F.max("lead_count") > 0).eqNullSafe(True).alias("has_lead"),
        F.min(pmod(F.hash("campaign"), lit(num_campaign_buckets))).alias(
            "campaign_code"
        ),
        bool_or(col("channel") == SEARCH_CHANNEL).cast("double").alias("searched"),
        (views > 0).cast("double").alias("viewed"),
        log_bucket(views).alias("view_level"),
        (total("save_count") > 0).cast("double").alias("saved"),
        log_bucket(F.count("adview_count")).alias("touch_level"),
    )


def train(features: DataFrame, max_iterations: int = MAX_ITERATIONS) -> PipelineModel:
    """Fit a logistic regression.

    All features are discretised, so identical visits are first aggregated into weighted rows and the cost per
    iteration doesn't grow with traffic. A pseudo-observation of weight 0.5 per class acts as the intercept's
    prior, which keeps the fit finite even if the training data has only one class.
    """
    feature_cols = ["campaign_code", *NUMERIC_FEATURES]
    grouped = features.groupBy(
        *feature_cols, col("has_lead").cast("double").alias("label")
    )
    grouped = grouped.agg(F.count("*").cast("double").alias("weight"))
    prior_rows = [(*(0 for _ in feature_cols), label, 0.5) for label in (0.0, 1.0)]
    prior = create_literal_table(
        features.sparkSession, prior_rows, grouped.schema.toNullable().toDDL()
    )
    examples = materialize(grouped.unionByName(prior).orderBy(*grouped.columns))
    reg_param = PRIOR_PRECISION / examples.agg(F.sum("weight")).first()[0]
    stages = [
        OneHotEncoder(
            inputCol="campaign_code", outputCol="campaign_vector", handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "campaign_vector"], outputCol="features"
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def has_converged(model: PipelineModel) -> bool:
    """Return whether the solver converged before the iteration limit. Requires a freshly trained model."""
    regression = model.stages[-1]
    return regression.summary.totalIterations < regression.getMaxIter()


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each visit's lead probability, clipped to lie strictly between 0 and 1.

    Equivalent to the model's `transform`, but uses column arithmetic to avoid building a vector per visit.
    """
    regression = model.stages[-1]
    weights = regression.coefficients.toArray().tolist()
    effect_rows = enumerate(weights[len(NUMERIC_FEATURES) :])
    effects = broadcast(
        create_literal_table(
            features.sparkSession, effect_rows, "campaign_code int, effect double"
        )
    )
    numeric_term = sum(
        col(name) * weight for name, weight in zip(NUMERIC_FEATURES, weights)
    )
    log_odds = numeric_term + coalesce("effect", lit(0.0)) + regression.intercept
    epsilon = 10.0**-SCORE_PLACES
    probability = greatest(
        lit(epsilon), least(lit(1 - epsilon), 1 / (1 + exp(-log_odds)))
    )
    return features.join(effects, "campaign_code", "left").select(
        *VISIT_KEY, "has_lead", probability.alias("score")
    )


def evaluate(predictions: DataFrame) -> EvaluationMetrics:
    """Compute log loss and ROC AUC. Only a bounded-size histogram of the scores is sorted."""
    has_lead = col("has_lead")
    probability = col("score")
    histogram = predictions.groupBy(
        floor(probability * 10**SCORE_PLACES).alias("bin")
    ).agg(
        count_if(has_lead).cast("double").alias("hits"),
        count_if(~has_lead).cast("double").alias("misses"),
        F.sum(-log(when(has_lead, probability).otherwise(1 - probability))).alias(
            "loss"
        ),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - col("misses") / 2
    metrics = histogram.withColumn("outranked", negatives_below).selectExpr(
        "CAST(coalesce(sum(hits + misses), 0) AS bigint)",
        "sum(loss) / sum(hits + misses)",
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses))",
    )
    return EvaluationMetrics(*metrics.first())
