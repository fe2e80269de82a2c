"""Purchase recommendations on Spark: from raw purchase lines to evaluated, ranked lists."""

from basketwise.periods import Cutoffs, Period
from basketwise.settings import Boosting, CandidateBudget, ListSettings
from basketwise.sources.tables import DataFolder

__all__ = [
    "Boosting",
    "CandidateBudget",
    "Cutoffs",
    "DataFolder",
    "ListSettings",
    "Period",
]
