"""Win-probability scoring, keyed labelling and result pips.

Each step is a column expression over one signal, so the whole chain from
typed signal to labelled signal is a single narrow projection with no
shuffle.  The draw that turns a probability into a Win or Loss is keyed by
the signal id, so a label never depends on partitioning, batch or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT_CONFIG, ScoringConfig
from tradelens.functions.draws import keyed_standard_normal, keyed_uniform
from tradelens.operators.prepare import add_risk_reward

LABEL_COLUMNS = ("SuccessProbability", "u", "Outcome", "ResultPips")


def _map_lookup(weights: dict, key: Column) -> Column:
    """Exact lookup in a literal map; NULL when the key is absent or NULL."""
    if not weights:
        return F.lit(None).cast("double")
    items = []
    for k, v in weights.items():
        items += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*items), key)


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def base_probability(rrr: Column | str = "RRR", cfg: ScoringConfig = DEFAULT_CONFIG,
                     slope: Column | None = None) -> Column:
    """``0.5 - (RRR - 2) * 0.05`` clipped to [0.3, 0.7]; +Infinity gives 0.3."""
    r = F.col(rrr) if isinstance(rrr, str) else rrr
    s = F.lit(cfg.rrr_slope) if slope is None else slope
    raw = F.lit(cfg.base_intercept) - (r - F.lit(cfg.rrr_pivot)) * s
    return clip(raw, cfg.base_min, cfg.base_max)


def pattern_weight(event_type: Column | str = "EventType", cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """The pattern's weight, 0 for any other label or NULL."""
    e = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.coalesce(_map_lookup(cfg.pattern_weights, e), F.lit(0.0))


def session_weight(session: Column | str = "Session", cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """The session's weight, 0 for any other text or NULL."""
    s = F.col(session) if isinstance(session, str) else session
    return F.coalesce(_map_lookup(cfg.session_weights, s), F.lit(0.0))


def prior_probability(event_type: Column | str = "EventType", cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Fallback probability: a fixed prior per pattern, 0.5 otherwise."""
    e = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.coalesce(_map_lookup(cfg.pattern_priors, e), F.lit(cfg.default_prior))


def success_probability(p_session: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Final clamp of the adjusted probability to [0.25, 0.75]."""
    return clip(p_session, cfg.final_min, cfg.final_max)


def add_probability_steps(df: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``p_base``, ``p_pattern``, ``p_session`` and ``SuccessProbability``.

    The pattern weight is added before the session weight, then the sum is
    clamped.  A NULL ratio gives NULL at every step.
    """
    return (df
            .withColumn("p_base", base_probability("RRR", cfg))
            .withColumn("p_pattern", F.col("p_base") + pattern_weight("EventType", cfg))
            .withColumn("p_session", F.col("p_pattern") + session_weight("Session", cfg))
            .withColumn("SuccessProbability", success_probability(F.col("p_session"), cfg)))


def score(cfg: ScoringConfig = DEFAULT_CONFIG, with_session: bool = True) -> Column:
    """The clamped success probability of a signal with ``RRR``, ``EventType`` and, unless it has none, ``Session``.

    Same value as ``SuccessProbability`` of `add_probability_steps`: the
    pattern weight is added before the session weight, then the sum is
    clamped.
    """
    p = base_probability("RRR", cfg) + pattern_weight("EventType", cfg)
    return success_probability(p + session_weight("Session", cfg) if with_session else p, cfg)


def outcome_label(p: Column, u: Column) -> Column:
    """``Win`` when the probability is known and the draw is below it, else ``Loss``."""
    return F.when(p.isNotNull() & (u < p), F.lit("Win")).otherwise(F.lit("Loss"))


def raw_pips(outcome: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Win: (target - entry) * 10000; Loss: (entry - stop) * -10000.

    Direction is ignored, as in the original scoring: a winning short is
    negative and a losing short positive.
    """
    e, s, t = F.col("EntryPrice"), F.col("StopLoss"), F.col("TakeProfit")
    return (F.when(outcome == "Win", (t - e) * F.lit(cfg.pip_factor))
            .otherwise((e - s) * F.lit(-cfg.pip_factor)))


def direction_aware_raw_pips(outcome: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Win: +|target - entry| * 10000; Loss: -|entry - stop| * 10000."""
    e, s, t = F.col("EntryPrice"), F.col("StopLoss"), F.col("TakeProfit")
    return (F.when(outcome == "Win", F.abs(t - e) * F.lit(cfg.pip_factor))
            .otherwise(-F.abs(e - s) * F.lit(cfg.pip_factor)))


def jpy_scaled(pips: Column, symbol: Column | str = "Symbol", cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Divide by 100 where the symbol contains ``JPY`` (case-sensitive); NULL is not scaled."""
    sym = F.col(symbol) if isinstance(symbol, str) else symbol
    divisor = F.when(sym.contains(cfg.jpy_marker), F.lit(cfg.jpy_divisor)).otherwise(F.lit(1.0))
    return pips / divisor


def imputed_pips(outcome: Column, key: str = "signal_id", cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Normal draw per outcome for logs without levels: Win N(20, 10), Loss N(-15, 5)."""
    z = keyed_standard_normal(key, seed=cfg.seed)
    return (F.when(outcome == "Win", F.lit(cfg.win_pips_mean) + F.lit(cfg.win_pips_sd) * z)
            .otherwise(F.lit(cfg.loss_pips_mean) + F.lit(cfg.loss_pips_sd) * z))


def _draw(key: str, seed: int | Column, draw: str | None) -> Column:
    """The supplied draw column when given, else the keyed uniform draw."""
    return F.col(draw) if draw else keyed_uniform(key, "outcome", seed)


def label_by_levels(df: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, key: str = "signal_id",
                    direction_aware: bool = False, seed: int | Column | None = None,
                    draw: str | None = None) -> DataFrame:
    """Score from risk-reward, pattern and session; label by the keyed draw; result pips.

    Expects ``RRR`` (see `tradelens.operators.prepare.add_risk_reward`).  Adds
    ``SuccessProbability``, ``u``, ``Outcome`` and ``ResultPips``.  ``draw``
    names a column of uniform draws to use instead of the keyed draw.
    """
    s = cfg.seed if seed is None else seed
    # One projection for both inputs of the label; Spark evaluates the shared
    # sub-expressions of the clamped score once.
    scored = df.withColumns({"SuccessProbability": score(cfg, "Session" in df.columns), "u": _draw(key, s, draw)})
    pips = direction_aware_raw_pips if direction_aware else raw_pips
    labelled = scored.withColumn("Outcome", outcome_label(F.col("SuccessProbability"), F.col("u")))
    result = pips(F.col("Outcome"), cfg)
    if "Symbol" in df.columns:
        result = jpy_scaled(result, "Symbol", cfg)
    return labelled.withColumn("ResultPips", result)


def label_with_weight_columns(df: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, key: str = "signal_id",
                              draw: str | None = None) -> DataFrame:
    """Score and label with per-row weights instead of the built-in maps.

    Expects ``RRR``, ``pattern_adjustment`` and ``session_adjustment`` (see
    `lookup_weights`).  The form and clamps of the score are unchanged.
    """
    p = base_probability("RRR", cfg) + F.col("pattern_adjustment") + F.col("session_adjustment")
    out = df.withColumn("SuccessProbability", success_probability(p, cfg)).withColumn("u", _draw(key, cfg.seed, draw))
    out = out.withColumn("Outcome", outcome_label(F.col("SuccessProbability"), F.col("u")))
    return out.withColumn("ResultPips", jpy_scaled(raw_pips(F.col("Outcome"), cfg), "Symbol", cfg))


def label_by_prior(df: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, key: str = "signal_id",
                   draw: str | None = None) -> DataFrame:
    """Fallback labelling: pattern prior (0.5 without patterns), keyed draw, imputed pips."""
    p = prior_probability("EventType", cfg) if "EventType" in df.columns else F.lit(cfg.default_prior)
    out = df.withColumns({"SuccessProbability": p, "u": _draw(key, cfg.seed, draw)})
    out = out.withColumn("Outcome", outcome_label(F.col("SuccessProbability"), F.col("u")))
    return out.withColumn("ResultPips", imputed_pips(F.col("Outcome"), key, cfg))


def has_levels_and_pattern(df: DataFrame) -> bool:
    """True when the table has all three price levels and a pattern column."""
    return {"EntryPrice", "StopLoss", "TakeProfit", "EventType"} <= set(df.columns)


def label_signals(df: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, key: str = "signal_id",
                  direction_aware: bool = False, draw: str | None = None) -> DataFrame:
    """Label a signal table, choosing the method once for the whole table.

    With the three levels and ``EventType`` present the score uses the
    risk-reward ratio, pattern and session; otherwise every row takes the
    fallback of `label_by_prior`.  The decision reads only the schema, so it
    costs no job.
    """
    if has_levels_and_pattern(df):
        if "RRR" not in df.columns:
            df = add_risk_reward(df)
        return label_by_levels(df, cfg, key, direction_aware, draw=draw)
    return label_by_prior(df, cfg, key, draw=draw)


def lookup_weights(signals: DataFrame, pattern_weights: DataFrame, session_weights: DataFrame,
                   default_prior: float = 0.5) -> DataFrame:
    """Attach pattern and session weights from weight tables, with defaults.

    Adds ``pattern_adjustment`` (0 without a match), ``prior`` (0.5 without a
    match or when the table's prior is NULL) and ``session_adjustment``.  Keys
    match exactly; NULL never matches.  The weight tables are unique by key,
    so no signal is lost or repeated.
    """
    pw = pattern_weights.select(F.col("pattern").alias("_pattern"),
                                F.col("adjustment").alias("_p_adj"), F.col("prior").alias("_prior"))
    sw = session_weights.select(F.col("session").alias("_session"),
                                F.col("adjustment").alias("_s_adj"))
    out = signals.join(pw, F.col("EventType") == F.col("_pattern"), "left")
    out = out.join(sw, F.col("Session") == F.col("_session"), "left")
    return (out
            .withColumn("pattern_adjustment", F.coalesce(F.col("_p_adj"), F.lit(0.0)))
            .withColumn("prior", F.coalesce(F.col("_prior"), F.lit(default_prior)))
            .withColumn("session_adjustment", F.coalesce(F.col("_s_adj"), F.lit(0.0)))
            .drop("_pattern", "_p_adj", "_prior", "_session", "_s_adj"))
