"""DuckDB reference queries for the candidate generation jobs."""

from basketwise.plans.customers_sql import (
    CUSTOMER_PRICE_BANDS,
    REPEAT_PURCHASE_ITEMS,
    top_values,
)
from basketwise.plans.items_sql import (
    BEST_SELLERS,
    BUSINESS_CANDIDATES,
    ITEM_POPULARITY,
    POPULAR_CANDIDATES,
    SIMILAR_ITEMS,
)
from basketwise.plans.links_sql import ITEM_LINKS, TOP_SUCCESSORS
from basketwise.plans.shop_sql import (
    ACTIVE_TARGETS,
    AFTER_HIST,
    IN_VAL,
    VAL_PAIRS,
    bought,
    enriched_purchases,
    pairs,
    with_features,
)

BOUGHT_TOGETHER_CANDIDATES = f"""
SELECT h.customer_id, item_id_rec AS item_id, max(support) AS support,
       bool_or(owned.item_id IS NOT NULL) AS already_bought
FROM {VAL_PAIRS} h
JOIN ({ITEM_LINKS}) ON h.item_id = item_id_source
LEFT JOIN {VAL_PAIRS} owned ON owned.customer_id = h.customer_id AND owned.item_id = item_id_rec
GROUP BY h.customer_id, item_id_rec
"""

LINK_CANDIDATE_POOL = f"""
WITH served AS (SELECT DISTINCT customer_id FROM {enriched_purchases(IN_VAL)})
SELECT customer_id, item_id, bool_or(by_link) AS linked, bool_or(NOT by_link) AS popular
FROM (
    SELECT customer_id, item_id, false AS by_link FROM served, ({BEST_SELLERS})
    UNION ALL
    SELECT customer_id, item_id, true
    FROM served JOIN ({BOUGHT_TOGETHER_CANDIDATES}) USING (customer_id)
)
GROUP BY ALL
"""

_LATEST_ITEMS = f"""
SELECT customer_id, row_number() OVER (
           PARTITION BY customer_id ORDER BY max(created_date) DESC, item_id)::INT AS rank, item_id
FROM {bought(AFTER_HIST)} GROUP BY customer_id, item_id
"""

_COLLABORATIVE = f"""
WITH related AS (
    SELECT item_id, next_item_id AS other FROM ({TOP_SUCCESSORS})
    UNION SELECT item_id, similar_item_id FROM ({SIMILAR_ITEMS})
),
offered AS (
    SELECT customer_id, other AS item_id
    FROM ({_LATEST_ITEMS}) JOIN related USING (item_id) WHERE rank <= 10
    EXCEPT SELECT * FROM {pairs(AFTER_HIST)}
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id
                          ORDER BY coalesce(popularity_score, 0) DESC, item_id)::INT AS rank,
       item_id
FROM offered LEFT JOIN ({ITEM_POPULARITY}) USING (item_id)
"""

_CONTENT = f"""
WITH offered AS (
    SELECT customer_id, item_id
    FROM ({top_values("brand", AFTER_HIST)}) JOIN item_catalog USING (brand)
    UNION
    SELECT customer_id, item_id
    FROM ({top_values("category", AFTER_HIST)}) JOIN item_catalog USING (category)
    EXCEPT SELECT * FROM {pairs(AFTER_HIST)}
)
SELECT customer_id, row_number() OVER (
           PARTITION BY customer_id ORDER BY popularity_score DESC, item_id)::INT AS rank,
       item_id, popularity_score
FROM offered
JOIN ({ITEM_POPULARITY}) USING (item_id)
JOIN item_catalog USING (item_id)
JOIN ({CUSTOMER_PRICE_BANDS}) USING (customer_id)
WHERE price BETWEEN price_min - 0.000001 AND price_max + 0.000001
"""

_REORDER = f"""
WITH repeats AS ({REPEAT_PURCHASE_ITEMS})
SELECT customer_id, rank, item_id, false AS fallback FROM repeats
UNION ALL SELECT *, true FROM ({_LATEST_ITEMS}) ANTI JOIN repeats USING (customer_id)
"""

COLLABORATIVE_CANDIDATES = f"SELECT * FROM ({_COLLABORATIVE}) WHERE rank <= 50"

CONTENT_CANDIDATES = f"SELECT * FROM ({_CONTENT}) WHERE rank <= 30"

REORDER_CANDIDATES = f"SELECT * FROM ({_REORDER}) WHERE rank <= 20"

CANDIDATES_BY_BUDGET = f"""
WITH served AS {ACTIVE_TARGETS},
budgets(budget, limits) AS (
    VALUES (50, [20, 12, 7, 5]), (100, [40, 25, 15, 10]), (200, [80, 50, 30, 20])
),
offers AS (
    SELECT customer_id, item_id, rank, 1 AS turn FROM ({_COLLABORATIVE})
    UNION ALL SELECT customer_id, item_id, rank, 2 FROM ({_CONTENT})
    UNION ALL SELECT customer_id, item_id, rank, 3 FROM ({_REORDER})
    UNION ALL SELECT customer_id, item_id, rank, 4 FROM served, ({BUSINESS_CANDIDATES})
),
taken AS (
    SELECT budget, customer_id, item_id, turn
    FROM offers JOIN served USING (customer_id) JOIN budgets ON rank <= limits[turn]
),
filler AS (
    SELECT budget, customer_id, item_id, 5 AS turn
    FROM (SELECT budget, customer_id, count(DISTINCT item_id) AS n FROM taken GROUP BY ALL)
    JOIN ({POPULAR_CANDIDATES}) ON rank <= budget - n
)
SELECT budget, customer_id, item_id,
       ['collaborative', 'content', 'reorder', 'business', 'popular'][min(turn)] AS strategy
FROM (FROM taken UNION ALL FROM filler) GROUP BY budget, customer_id, item_id
"""

UNIFIED_CANDIDATES = (
    f"SELECT * EXCLUDE (budget) FROM ({CANDIDATES_BY_BUDGET}) WHERE budget = 200"
)

CANDIDATE_FEATURES = with_features(
    f"SELECT customer_id, item_id FROM ({UNIFIED_CANDIDATES})", IN_VAL
)

LOOKUP_SIZES = f"""
SELECT 'history' AS lookup_name, count(*) AS row_count, count(DISTINCT customer_id) AS key_count
FROM {pairs(AFTER_HIST)}
UNION ALL SELECT 'successors', count(*), count(DISTINCT item_id) FROM ({TOP_SUCCESSORS})
UNION ALL SELECT 'popularity', count(*), count(DISTINCT item_id) FROM ({ITEM_POPULARITY})
UNION ALL SELECT 'top_popular', count(*), count(DISTINCT item_id) FROM ({POPULAR_CANDIDATES})
UNION ALL SELECT 'similar', count(*), count(DISTINCT item_id) FROM ({SIMILAR_ITEMS})
UNION ALL SELECT 'business', count(*), count(DISTINCT item_id) FROM ({BUSINESS_CANDIDATES})
UNION ALL SELECT 'reorder', count(*), count(DISTINCT customer_id) FROM ({REPEAT_PURCHASE_ITEMS})
"""
