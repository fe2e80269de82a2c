"""DuckDB SQL reference queries for the serving jobs."""

from basketwise.plans.candidates_sql import (
    BOUGHT_TOGETHER_CANDIDATES,
    LINK_CANDIDATE_POOL,
    UNIFIED_CANDIDATES,
)
from basketwise.plans.imports_sql import WARM_LIST_ROWS
from basketwise.plans.items_sql import BEST_SELLERS
from basketwise.plans.shop_sql import IN_VAL, VAL_PAIRS, bought, with_features


def _scored(candidates_sql: str) -> str:
    """Return SQL that adds features and the saved model's probability to customer-item pairs."""
    return f"""
    WITH RECURSIVE featured AS MATERIALIZED ({with_features(candidates_sql, IN_VAL)}),
    nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(leaf_value, 1) - 1 AS node,
               unnest(split_feature) AS feature, unnest(split_value) AS threshold,
               unnest(left_child) AS low, unnest(right_child) AS high, unnest(leaf_value) AS leaf
        FROM prior_ranker
    ),
    walk AS (
        SELECT brand_cnt, age_cnt, cat_cnt, tree_id, 0 AS node
        FROM (SELECT DISTINCT brand_cnt, age_cnt, cat_cnt FROM featured), prior_ranker
        UNION ALL
        SELECT brand_cnt, age_cnt, cat_cnt, tree_id,
               if([brand_cnt, age_cnt, cat_cnt][feature] < threshold, low, high)
        FROM walk JOIN nodes USING (tree_id, node) WHERE feature <> 0
    ),
    margins AS (
        SELECT brand_cnt, age_cnt, cat_cnt, sum(leaf) AS margin
        FROM walk JOIN nodes USING (tree_id, node) WHERE feature = 0 GROUP BY ALL
    )
    SELECT featured.*, 1 / (1 + exp(-coalesce(margin, 0))) AS probability
    FROM featured LEFT JOIN margins USING (brand_cnt, age_cnt, cat_cnt)
    """


def _top_k(
    candidates_sql: str, score_expr: str, columns: str = "item_id", limit: int = 10
) -> str:
    return f"""
    SELECT * FROM (
        SELECT customer_id,
               row_number() OVER (
                   PARTITION BY customer_id ORDER BY score DESC, item_id
               )::INT AS rank,
               {columns}, score
        FROM (SELECT *, {score_expr} AS score FROM ({_scored(candidates_sql)}))
    ) WHERE rank <= {limit}
    """


_UNBOUGHT_POOL = (
    f"FROM ({LINK_CANDIDATE_POOL}) ANTI JOIN {VAL_PAIRS} USING (customer_id, item_id)"
)

SCORED_WARM_LISTS = _scored(
    f"SELECT DISTINCT customer_id, item_id FROM ({WARM_LIST_ROWS})"
)

LINK_BOOSTED_RECOMMENDATIONS = _top_k(
    _UNBOUGHT_POOL, "probability + if(linked, 100, 0)", "item_id, linked"
)

POPULAR_POOL_RECOMMENDATIONS = _top_k(f"{_UNBOUGHT_POOL} WHERE popular", "probability")

SELECTOR_RECOMMENDATIONS = _top_k(
    UNIFIED_CANDIDATES, "probability", "item_id, strategy"
)

RANKED_CANDIDATES = _top_k(
    UNIFIED_CANDIDATES, "probability", "item_id, strategy", limit=200
)

COLD_START_RECOMMENDATIONS = f"""
WITH cold AS (
    SELECT customer_id FROM ground_truth EXCEPT SELECT customer_id FROM ({WARM_LIST_ROWS})
),
personal AS (
    SELECT customer_id, item_id, 'repurchase' AS source, epoch_us(max(created_date)) AS strength
    FROM {bought(IN_VAL)} GROUP BY customer_id, item_id
    UNION ALL
    SELECT customer_id, item_id, 'linked', support
    FROM ({BOUGHT_TOGETHER_CANDIDATES}) WHERE NOT already_bought
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id
                          ORDER BY source = 'linked', strength DESC, item_id)::INT AS rank,
       item_id, source
FROM cold JOIN personal USING (customer_id)
UNION ALL
SELECT customer_id, rank, item_id, 'popular'
FROM (FROM cold ANTI JOIN personal USING (customer_id)), ({BEST_SELLERS}) WHERE rank <= 100
"""

SUBMISSION_RECORDS = f"""
WITH ranked AS (
    SELECT customer_id, item_id, min(rank) AS rank
    FROM ({WARM_LIST_ROWS}) SEMI JOIN ground_truth USING (customer_id) GROUP BY ALL
    UNION ALL SELECT customer_id, item_id, rank FROM ({COLD_START_RECOMMENDATIONS})
)
SELECT customer_id::VARCHAR AS customer_id,
       array_to_string(list(item_id ORDER BY rank)[1:12], ' ') AS prediction
FROM ranked GROUP BY ranked.customer_id
"""

MERGED_LISTS = f"""
WITH stored AS ({WARM_LIST_ROWS}), fresh AS ({LINK_BOOSTED_RECOMMENDATIONS})
SELECT customer_id, rank, item_id,
       if(customer_id IN (SELECT customer_id FROM stored), 'replaced', 'added') AS status
FROM fresh
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN fresh USING (customer_id)
"""
