"""Learning win probabilities from real outcomes.

* `win_probability_model` trains a regularised logistic regression (Spark
  ML) on signal fields only and scores every signal.
* `fit_score_weights` re-tunes the pattern, session and risk-reward weights
  of the hand-made score while keeping its form and clamps.

Labels are real outcomes exactly ``Win`` (1) or ``Loss`` (0).  A keyed draw
holds out a fifth of the signals for evaluation; training never sees them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT_CONFIG, ScoringConfig
from tradelens.functions.draws import keyed_uniform
from tradelens.operators import scoring
from tradelens.operators.lineage import cut_lineage

HOLD_OUT_SHARE = 0.2
CATEGORICAL = ("EventType", "Session", "Symbol", "Timeframe", "DayOfWeek", "Hour", "Direction", "RRRBand")


def held_out(key: str = "signal_id", seed: int = 42, share: float = HOLD_OUT_SHARE) -> Column:
    """True for the evaluation share of signals, by a keyed draw on the signal id."""
    return keyed_uniform(key, "split", seed) < F.lit(share)


def real_label(outcome: str = "RealOutcome") -> Column:
    """1.0 for Win, 0.0 for Loss, NULL for any other reported outcome."""
    o = F.col(outcome)
    return F.when(o == "Win", F.lit(1.0)).when(o == "Loss", F.lit(0.0))


def model_features(enriched: DataFrame) -> DataFrame:
    """Model inputs derived from signal fields only, never from outcomes.

    Categories are kept as text with an explicit token for missing values;
    the risk-reward ratio enters both as a capped number and as a band.
    """
    rrr = F.col("RRR")
    finite = F.when(rrr.isNotNull() & (rrr < F.lit(float("inf"))), rrr)
    capped = F.least(F.coalesce(finite, F.lit(2.0)), F.lit(10.0))
    band = (F.when(rrr.isNull(), F.lit("none"))
            .when(rrr == F.lit(float("inf")), F.lit("inf"))
            .otherwise(F.least(F.floor(rrr * 2), F.lit(20)).cast("string")))
    direction = (F.when(F.col("TakeProfit") > F.col("EntryPrice"), F.lit("long"))
                 .when(F.col("TakeProfit") < F.col("EntryPrice"), F.lit("short"))
                 .otherwise(F.lit("flat")))
    out = enriched.withColumns({
        "RRRNum": capped, "RRRMissing": rrr.isNull().cast("double"), "RRRBand": band,
        "Direction": direction, "DayOfWeek": F.lower(F.col("DayOfWeek")),
        "Hour": F.col("Hour").cast("string"),
    })
    return out.withColumns({c: F.coalesce(F.col(c), F.lit("<missing>")) for c in CATEGORICAL})


def win_probability_model(enriched: DataFrame, outcomes_joined: DataFrame, reg: float = 0.001,
                          max_iter: int = 100) -> DataFrame:
    """Probability of a real win for every signal, from a logistic regression.

    ``enriched`` holds one row per signal (all signals are scored);
    ``outcomes_joined`` holds ``signal_id`` and ``RealOutcome`` for signals
    with a report.  Training uses labelled signals that are not held out.
    Output: ``signal_id``, ``p_win`` in [0, 1] and ``held_out``.
    """
    feats = model_features(enriched)
    labels = outcomes_joined.select("signal_id", real_label().alias("label"))
    train = (feats.join(labels, "signal_id", "inner")
             .where(F.col("label").isNotNull() & ~held_out()))
    stages = [
        # All categories are indexed in one pass over the training rows.
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["RRRNum", "RRRMissing"] + [f"{c}_oh" for c in CATEGORICAL],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=max_iter),
    ]
    # The training rows are read once per stage and once per solver pass; keep them.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(feats)
    return scored.select("signal_id", vector_to_array("probability")[1].alias("p_win"),
                         held_out().alias("held_out"))


# --- re-tuning the hand-made score -------------------------------------------

#: Kinds of weight that have one value for each label, and the signal column that holds the label.
LABELLED = {"pattern": "EventType", "session": "Session"}


def weight_rows(pattern_weights: DataFrame, session_weights: DataFrame) -> DataFrame:
    """The two weight tables as one table of ``kind``, ``label`` and ``weight``."""
    return (pattern_weights.select(F.lit("pattern").alias("kind"), F.col("pattern").alias("label"), F.col("adjustment").alias("weight"))
            .unionByName(session_weights.select(F.lit("session").alias("kind"), F.col("session").alias("label"),
                                                F.col("adjustment").alias("weight"))))


def _weighted(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``pattern_weight`` and ``session_weight`` to each row; 0 for a label without one."""
    for kind, column in LABELLED.items():
        own = weights.where(F.col("kind") == kind).select(F.col("label").alias("_label"), F.col("weight").alias("_weight"))
        rows = rows.join(own, F.col(column) == F.col("_label"), "left").withColumn(
            f"{kind}_weight", F.coalesce("_weight", F.lit(0.0))).drop("_label", "_weight")
    return rows


def _log_likelihood(pattern: Column, session: Column, slope: Column, cfg: ScoringConfig) -> Column:
    """Aggregate: log likelihood of the rows' wins and losses under the score with these weights."""
    p = scoring.success_probability(scoring.base_probability("RRR", cfg, slope=slope) + pattern + session, cfg)
    return F.sum(F.col("wins") * F.log(p) + (F.col("n") - F.col("wins")) * F.log(F.lit(1.0) - p))


def log_loss(rows: DataFrame, weights: DataFrame, slope: float, cfg: ScoringConfig = DEFAULT_CONFIG) -> float:
    """Mean log loss of the score on aggregated rows (EventType, Session, RRR, n, wins)."""
    likelihood = _log_likelihood(F.col("pattern_weight"), F.col("session_weight"), F.lit(slope), cfg)
    r = _weighted(rows, weights).agg(likelihood.alias("a"), F.sum("n").alias("b")).first()
    return -r["a"] / r["b"] if r["b"] else float("nan")


def score_training_rows(joined: DataFrame, rrr_resolution: float = 0.01) -> DataFrame:
    """Decided, non-held-out signals with a ratio, reduced to counts per (pattern, session, ratio).

    The ratio is rounded to ``rrr_resolution`` for fitting only; the
    reduction is one partial aggregation and its size is bounded by the
    number of label combinations times the distinct rounded ratios.
    """
    d = joined.where(F.col("RRR").isNotNull() & F.col("RealOutcome").isin("Win", "Loss") & ~held_out())
    r = F.when(F.col("RRR") == F.lit(float("inf")), F.col("RRR")).otherwise(
        F.round(F.col("RRR") / rrr_resolution) * rrr_resolution)
    return (d.groupBy("EventType", "Session", r.alias("RRR"))
            .agg(F.count(F.lit(1)).cast("double").alias("n"),
                 F.count_if(F.col("RealOutcome") == "Win").cast("double").alias("wins")))


def _grid(lo: float, hi: float, step: float) -> list[float]:
    n = int(round((hi - lo) / step))
    return [round(lo + i * step, 10) for i in range(n + 1)]


def _best(candidate: str = "candidate") -> Column:
    """Aggregate: the likeliest candidate; among equals the one nearest to 0, and of two such the positive one."""
    c = F.col(candidate)
    return F.max_by(c, F.struct(F.round("likelihood", 6), -F.abs(c), c))


def _best_weights(rows: DataFrame, kind: str, candidates: list[float], slope: float, cfg: ScoringConfig) -> DataFrame:
    """For each label of ``kind``, the candidate weight with the lowest training loss, as rows of a weight table.

    Labels are independent of each other as long as the other weights stay, so all are tuned at once.
    """
    label = LABELLED[kind]
    tried = rows.where(F.col(label).isNotNull()).withColumn("candidate", F.explode(F.lit(candidates)))
    pattern, session = (F.col("candidate" if kind == own else f"{own}_weight") for own in LABELLED)
    likelihood = tried.groupBy(label, "candidate").agg(
        _log_likelihood(pattern, session, F.lit(slope), cfg).alias("likelihood"))
    return likelihood.groupBy(F.lit(kind).alias("kind"), F.col(label).alias("label")).agg(_best().alias("weight"))


def _best_slope(rows: DataFrame, candidates: list[float], cfg: ScoringConfig) -> float:
    tried = rows.withColumn("candidate", F.explode(F.lit(candidates)))
    likelihood = _log_likelihood(F.col("pattern_weight"), F.col("session_weight"), F.col("candidate"), cfg)
    return tried.groupBy("candidate").agg(likelihood.alias("likelihood")).agg(_best()).first()[0]


def weight_search_range(largest: float, cfg: ScoringConfig) -> float:
    """Largest weight magnitude that can still change a clamped score, where other weights are at most ``largest``.

    Beyond it, base + weight + other weight lies outside the final clamp for
    every ratio, so every larger weight gives the same scores.
    """
    return max(cfg.final_max - cfg.base_min, cfg.base_max - cfg.final_min) + 2 * largest


def fit_score_weights(rows: DataFrame, weights: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, rounds: int = 3,
                      weight_step: float = 0.005, slope_range: tuple[float, float] = (-0.5, 1.0)) -> tuple[DataFrame, float]:
    """Coordinate search of the score's weights on aggregated training rows.

    ``weights`` is the table to start from (see `weight_rows`).  Returns the fitted table and the fitted risk-reward slope.

    Each round tunes the slope, then every pattern weight, then
    every session weight, each by an exhaustive grid evaluated in one Spark
    job (the clamps make the loss flat in places, so a grid is safer than a
    gradient).  The weight grid spans `weight_search_range`, beyond which a
    weight changes no score.  A change is kept only when it lowers the
    training loss, so the result is never worse on the training rows than
    the starting weights.  The weights stay a table that is joined in each round; only the slope
    and the losses reach the driver.
    """
    rows = cut_lineage(rows)
    weights, slope = cut_lineage(weights), cfg.rrr_slope
    largest = weights.agg(F.max(F.abs("weight"))).first()[0] or 0.0
    bound = weight_search_range(largest, cfg)
    grid, slopes = _grid(-bound, bound, weight_step), _grid(*slope_range, weight_step)
    if rows.isEmpty():
        return weights, slope
    best_loss = log_loss(rows, weights, slope, cfg)
    for _ in range(rounds):
        improved = False
        for kind in ("slope", *LABELLED):
            trial, trial_slope = weights, slope
            if kind == "slope":
                trial_slope = _best_slope(_weighted(rows, weights), slopes, cfg)
            else:
                fitted = _best_weights(_weighted(rows, weights), kind, grid, slope, cfg)
                trial = cut_lineage(weights.withColumnRenamed("weight", "before").join(fitted, ["kind", "label"], "full").select(
                    "kind", "label", F.coalesce("weight", "before").alias("weight")))
            loss = log_loss(rows, trial, trial_slope, cfg)
            if loss < best_loss - 1e-12:
                weights, slope, best_loss, improved = trial, trial_slope, loss, True
        if not improved:
            break
    return weights, slope


def weights_table(signals: DataFrame, weights: DataFrame, slope: float) -> DataFrame:
    """Weights as rows (kind, label, weight) for every pattern and session in ``signals``, plus the slope.

    Labels without a weight get 0, as in the score.
    """
    labels = signals.select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("label")) for kind, column in LABELLED.items()])))
    found = labels.where("label IS NOT NULL").distinct().join(weights, ["kind", "label"], "left").fillna(0.0, ["weight"])
    return found.unionByName(signals.limit(1).select(
        F.lit("slope").alias("kind"), F.lit("rrr").alias("label"), F.lit(float(slope)).alias("weight")))
