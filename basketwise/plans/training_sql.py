"""DuckDB reference queries for the training data jobs."""

from basketwise.plans.customers_sql import top_values
from basketwise.plans.items_sql import trending
from basketwise.plans.shop_sql import (
    BEFORE_VAL,
    IN_HIST,
    IN_RECENT,
    IN_VAL,
    pairs,
    with_features,
)


def _negatives(feature_period: str, label_period: str) -> str:
    return f"""
    SELECT customer_id, item_id, 0 AS label
    FROM ({top_values("category", feature_period)}) c
    JOIN ({trending(feature_period)}) t USING (category)
    ANTI JOIN {pairs(f"({feature_period} OR {label_period})")} b USING (customer_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY c.rank, t.rank) <= 10
    """


def _examples(feature_period: str, label_period: str) -> str:
    positives_sql = f"SELECT *, 1 AS label FROM {pairs(label_period)}"
    labels_sql = f"{positives_sql} UNION ALL {_negatives(feature_period, label_period)}"
    return f"SELECT * EXCLUDE (label), label FROM ({with_features(labels_sql, feature_period)})"


POSITIVE_LABELS = f"SELECT *, 1 AS label FROM {pairs(IN_RECENT)}"

HARD_NEGATIVES = _negatives(IN_HIST, IN_RECENT)

TRAINING_SET = _examples(IN_HIST, IN_RECENT)

HOLDOUT_SET = _examples(BEFORE_VAL, IN_VAL)

FEATURE_DENSITY_REPORT = f"""
SELECT *, all_zero / nullif(total_rows, 0) AS all_zero_share,
       brand_zero / nullif(total_rows, 0) AS brand_zero_share,
       age_zero / nullif(total_rows, 0) AS age_zero_share,
       cat_zero / nullif(total_rows, 0) AS cat_zero_share,
       coalesce(all_zero_share > 0.8, false) AS too_sparse
FROM (
    SELECT count(*) AS total_rows, count(*) FILTER (brand_cnt + age_cnt + cat_cnt = 0) AS all_zero,
           count(*) FILTER (brand_cnt = 0) AS brand_zero, count(*) FILTER (age_cnt = 0) AS age_zero,
           count(*) FILTER (cat_cnt = 0) AS cat_zero
    FROM ({TRAINING_SET})
)
"""
