"""The recommender's default dates, list lengths and model settings."""

from dataclasses import dataclass
from datetime import datetime

# Inclusive cutoffs for the history period and label month, and the recommendation as-of time.
HIST_END = datetime(2024, 10, 31, 23, 59, 59)
RECENT_END = datetime(2024, 11, 30, 23, 59, 59)
AS_OF = datetime(2025, 1, 1)

# Item-to-item tables.
MIN_SUPPORT = 3
LINKS_PER_ITEM = 12
TRIED_SUPPORTS = (2, 3, 5, 10)
TRIED_LINK_COUNTS = (6, 12, 24)
SUCCESSORS_PER_ITEM = 50
SIMILAR_PER_ITEM = 30

# Non-personalized candidate pools.
WARM_POOL_SIZE = 200
COLD_POOL_SIZE = 100
POPULAR_POOL_SIZE = 200
POPULAR_CANDIDATES = 30
PROMOTED_ITEMS = 10
NEW_ARRIVALS = 10
NEW_ARRIVAL_DAYS = 30
HIGH_MARGIN_ITEMS = 20
BUSINESS_CANDIDATES = 20

# Personalized candidate strategies.
SEED_ITEMS = 10
COLLABORATIVE_CANDIDATES = 50
FAVOURITES = 3
SINGLE_PRICE_SPREAD = 0.3
CONTENT_CANDIDATES = 30
REPEAT_MIN_PURCHASES = 2
REPEAT_ITEMS = 30
REORDER_CANDIDATES = 20

# Training data.
TRENDING_PER_CATEGORY = 50
NEGATIVES_PER_CUSTOMER = 10
MAX_ALL_ZERO_SHARE = 0.8

# Final recommendation lists.
LINK_BONUS = 100.0
TOP_K = 10
SUBMISSION_ITEMS = 12

# Ranker features in model input order, mapped to the item attribute that each one counts.
FEATURE_ATTRIBUTES = {
    "brand_cnt": "brand",
    "age_cnt": "age_group",
    "cat_cnt": "category",
}
FEATURES = tuple(FEATURE_ATTRIBUTES)
ATTRIBUTES = tuple(FEATURE_ATTRIBUTES.values())


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters for the ranker.

    Training sets larger than ``max_examples`` are downsampled to that size.
    """

    trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 8
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0
    seed: int = 0
    max_examples: int = 10_000_000


@dataclass(frozen=True)
class ListSettings:
    """Warm list length, negative sampling and item link thresholds for a full run."""

    k: int = TOP_K
    negatives_per_customer: int = NEGATIVES_PER_CUSTOMER
    min_support: int = MIN_SUPPORT
    links_per_item: int = LINKS_PER_ITEM


@dataclass(frozen=True)
class CandidateBudget:
    """Total candidates per customer and each strategy's quota; popular items fill the rest."""

    total: int = 200

    @property
    def collaborative(self) -> int:
        return self.total * 40 // 100

    @property
    def content(self) -> int:
        return self.total * 25 // 100

    @property
    def reorder(self) -> int:
        return self.total * 15 // 100

    @property
    def business(self) -> int:
        return self.total * 10 // 100
