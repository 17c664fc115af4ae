"""Scoring configuration: weights, clamps, pip scale and seed in one frozen object.

The defaults are the hand-made weights of the signal scoring model.  Override
any of them with `dataclasses.replace`, or attach weights from tables with
`tradelens.operators.scoring.lookup_weights`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Win-probability adjustment per pattern label, matched exactly; others add 0.
DEFAULT_PATTERN_WEIGHTS = {
    "BullishEngulfing": 0.05, "BearishEngulfing": 0.05,
    "BullishSweep": 0.03, "BearishSweep": 0.03,
    "BullishBreakout": 0.07, "BearishBreakout": 0.07,
    "SupportRetest": 0.08, "ResistanceRetest": 0.08,
    "BullishEMACross": 0.02, "BearishEMACross": 0.02,
    "HighVolumeBullish": 0.06, "HighVolumeBearish": 0.06,
    "Consolidation": 0.0,
    "LowVolume": -0.05,
}

# Win-probability adjustment per market session, matched exactly; others add 0.
DEFAULT_SESSION_WEIGHTS = {"Asian": -0.02, "European": 0.03, "American": 0.02}

# Fallback win probability per pattern when price levels are missing; others 0.5.
DEFAULT_PATTERN_PRIORS = {
    "BullishEngulfing": 0.58, "BearishEngulfing": 0.56,
    "BullishSweep": 0.55, "BearishSweep": 0.54,
    "BullishBreakout": 0.60, "BearishBreakout": 0.59,
    "SupportRetest": 0.62, "ResistanceRetest": 0.60,
    "BullishEMACross": 0.52, "BearishEMACross": 0.51,
    "Consolidation": 0.48,
    "HighVolumeBullish": 0.57, "HighVolumeBearish": 0.56,
    "LowVolume": 0.45,
}


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters of the win-probability score, the labels and the pips."""

    # Base probability: 0.5 - (RRR - rrr_pivot) * rrr_slope, clipped.
    base_intercept: float = 0.5
    rrr_pivot: float = 2.0
    rrr_slope: float = 0.05
    base_min: float = 0.3
    base_max: float = 0.7
    # Final clamp of the adjusted probability.
    final_min: float = 0.25
    final_max: float = 0.75
    pattern_weights: dict = field(default_factory=lambda: dict(DEFAULT_PATTERN_WEIGHTS))
    session_weights: dict = field(default_factory=lambda: dict(DEFAULT_SESSION_WEIGHTS))
    pattern_priors: dict = field(default_factory=lambda: dict(DEFAULT_PATTERN_PRIORS))
    default_prior: float = 0.5
    # Result in pips: price difference times pip_factor, divided by
    # jpy_divisor for symbols containing jpy_marker (case-sensitive).
    pip_factor: float = 10000.0
    jpy_marker: str = "JPY"
    jpy_divisor: float = 100.0
    # Imputed pips when levels are missing: Normal(mean, sd) per outcome.
    win_pips_mean: float = 20.0
    win_pips_sd: float = 10.0
    loss_pips_mean: float = -15.0
    loss_pips_sd: float = 5.0
    seed: int = 42


DEFAULT_CONFIG = ScoringConfig()
