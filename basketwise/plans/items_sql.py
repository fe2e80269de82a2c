"""DuckDB SQL reference queries for the item jobs."""

from basketwise.plans.shop_sql import AFTER_HIST, IN_HIST, IN_VAL, bought

BEST_SELLERS = f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank,
           item_id, count(*) AS purchase_count
    FROM purchases WHERE {IN_VAL} AND item_id IS NOT NULL
    GROUP BY item_id
) WHERE rank <= 200
"""

ITEM_POPULARITY = f"""
SELECT item_id, category, count(*) AS purchase_count,
       coalesce(sum(quantity), 0) AS total_quantity, count(DISTINCT customer_id) AS unique_buyers,
       sqrt(count(*) * count(DISTINCT customer_id)) AS popularity_score
FROM {bought(AFTER_HIST)} JOIN item_catalog USING (item_id)
GROUP BY item_id, category
"""

POPULAR_CANDIDATES = f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY popularity_score DESC, item_id)::INT AS rank,
           item_id, category,
           CASE WHEN category IS NOT NULL THEN row_number() OVER (
               PARTITION BY category ORDER BY popularity_score DESC, item_id
           )::INT END AS category_rank,
           popularity_score
    FROM ({ITEM_POPULARITY})
) WHERE rank <= 200
"""


def trending(period_filter: str) -> str:
    """Return SQL for the 50 best sellers per category in a period."""
    return f"""
    SELECT * FROM (
        SELECT category,
               row_number() OVER (
                   PARTITION BY category ORDER BY count(*) DESC, item_id
               )::INT AS rank,
               item_id, count(*) AS purchase_count
        FROM (SELECT item_id FROM purchases WHERE {period_filter}) JOIN item_catalog USING (item_id)
        WHERE category IS NOT NULL
        GROUP BY category, item_id
    ) WHERE rank <= 50
    """


CATEGORY_TRENDING_ITEMS = trending(IN_HIST)

SIMILAR_ITEMS = f"""
SELECT * FROM (
    WITH alike AS (
        SELECT a.item_id, b.item_id AS similar_item_id
        FROM item_catalog a JOIN item_catalog b USING (category)
        UNION
        SELECT a.item_id, b.item_id FROM item_catalog a JOIN item_catalog b USING (brand)
    )
    SELECT a.item_id,
           row_number() OVER (
               PARTITION BY a.item_id ORDER BY coalesce(popularity_score, 0) DESC, similar_item_id
           )::INT AS rank,
           similar_item_id
    FROM alike a LEFT JOIN ({ITEM_POPULARITY}) p ON p.item_id = similar_item_id
    WHERE a.item_id <> similar_item_id
) WHERE rank <= 30
"""

ITEM_ATTRIBUTE_INDEX = """
SELECT attribute, attr_value, count(*) AS item_count,
       string_agg(item_id, ' ' ORDER BY item_id) AS item_list
FROM (
    SELECT item_id, 'brand' AS attribute, brand AS attr_value FROM item_catalog
    UNION ALL SELECT item_id, 'category', category FROM item_catalog
)
WHERE attr_value IS NOT NULL GROUP BY ALL
"""

BUSINESS_RULE_LISTS = f"""
SELECT * FROM (
    SELECT 'promoted' AS rule_name,
           row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank, item_id
    FROM purchases WHERE {AFTER_HIST} AND discount > 0 AND item_id IS NOT NULL GROUP BY item_id
    UNION ALL
    SELECT 'new_arrival', row_number() OVER (ORDER BY created_date DESC, item_id)::INT, item_id
    FROM item_catalog WHERE created_date > TIMESTAMP '2024-12-02'
    UNION ALL
    SELECT 'high_margin', row_number() OVER (ORDER BY gp DESC NULLS LAST, item_id)::INT, item_id
    FROM item_catalog
) WHERE rank <= if(rule_name = 'high_margin', 20, 10)
"""

BUSINESS_CANDIDATES = f"""
SELECT * FROM (
    WITH turns AS (
        SELECT item_id, rule_name, row_number() OVER (
            ORDER BY rank, list_position(['promoted', 'new_arrival', 'high_margin'], rule_name)
        ) AS turn
        FROM ({BUSINESS_RULE_LISTS})
    )
    SELECT row_number() OVER (ORDER BY min(turn))::INT AS rank, item_id,
           arg_min(rule_name, turn) AS rule_name
    FROM turns GROUP BY item_id
) WHERE rank <= 20
"""
