"""Settings shared by the jobs: codes, families, calendar rules and defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ChurnConfig:
    """Business rules of the renewal-churn model.

    families: renewal families in target-column order; each gets a column
        ``churn_<lower-case family>``.
    holder_code: member_type value of the policy holder; only holder rows count.
    term_months: length of a policy year.
    check_offset_months: months after a renewal at which survival is checked.
    district_default: value given to a missing district before cleaning.
    zero_fill_prefix: numeric features with this prefix are zero-filled.
    zero_fill_names: further measures zero-filled by name when present.
    cutoff: scores strictly above it are predicted churn.
    model_version: version stamped on stored models and predictions.
    """

    families: tuple[str, ...] = ("ESSENTIAL", "NETWORK", "FULLCARE", "PRIORITY")
    holder_code: str = "T"
    term_months: int = 12
    check_offset_months: int = 1
    district_default: str = "LIMA"
    zero_fill_prefix: str = "amount"
    # Measures the cleaning rules fill with 0 by name; skipped when absent.
    zero_fill_names: tuple[str, ...] = ()
    cutoff: float = 0.5
    model_version: str = "0.1.0"
    gbt: dict = field(
        default_factory=lambda: {
            "maxIter": 100,
            "maxDepth": 4,
            "stepSize": 0.05,
            "maxBins": 512,
            "subsamplingRate": 0.7,
            "featureSubsetStrategy": "0.9",
            "minInstancesPerNode": 20,
            "seed": 42,
        }
    )

    def target(self, family: str) -> str:
        return f"churn_{family.lower()}"

    @property
    def targets(self) -> list[str]:
        return [self.target(f) for f in self.families]


DEFAULT = ChurnConfig()

# Default dates used by the standard runs of the jobs.
TRAINING_RUN_MONTH = dt.date(2021, 5, 1)
SCORING_RUN_MONTH = dt.date(2021, 6, 1)
SCORING_RUN_TIME = dt.datetime(2021, 6, 5, 3, 0, 0)
