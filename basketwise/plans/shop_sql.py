"""Shared DuckDB SQL fragments for the jobs' reference queries, using the default cutoffs.

The queries are unoptimized (including self-joins) and intended for validating small datasets.
"""

IN_HIST = "created_date <= TIMESTAMP '2024-10-31 23:59:59'"
AFTER_HIST = "created_date > TIMESTAMP '2024-10-31 23:59:59'"
BEFORE_VAL = "created_date <= TIMESTAMP '2024-11-30 23:59:59'"
IN_VAL = "created_date > TIMESTAMP '2024-11-30 23:59:59'"
IN_RECENT = f"{AFTER_HIST} AND {BEFORE_VAL}"
DATED = "created_date IS NOT NULL"

SPLIT = f"""
CASE WHEN {IN_HIST} THEN 'hist' WHEN {IN_RECENT} THEN 'recent' WHEN {IN_VAL} THEN 'val'
     ELSE 'undated' END
"""


def bought(period: str) -> str:
    """Return a subquery of a period's purchases with non-null customer and item IDs."""
    ids_not_null = "customer_id IS NOT NULL AND item_id IS NOT NULL"
    return f"(SELECT * FROM purchases WHERE {ids_not_null} AND {period})"


def pairs(period: str) -> str:
    """Return a subquery of the distinct customer-item pairs in a period."""
    return f"(SELECT DISTINCT customer_id, item_id FROM {bought(period)})"


def enriched_purchases(period: str) -> str:
    """Return a subquery of a period's purchases inner-joined to their catalog attributes."""
    return f"""(
        SELECT customer_id, item_id, p.created_date, brand, age_group, category, price
        FROM {bought(period)} p JOIN item_catalog USING (item_id)
    )"""


def with_features(pairs_sql: str, period: str) -> str:
    """Add a period's brand, age group and category purchase counts to a customer-item query."""
    return f"""
    WITH seen AS {enriched_purchases(period)}
    SELECT r.*, coalesce(b.n, 0)::DOUBLE AS brand_cnt, coalesce(a.n, 0)::DOUBLE AS age_cnt,
           coalesce(c.n, 0)::DOUBLE AS cat_cnt
    FROM ({pairs_sql}) r
    LEFT JOIN item_catalog i ON i.item_id = r.item_id
    LEFT JOIN (SELECT customer_id, brand, count(*) AS n FROM seen GROUP BY ALL) b
        ON b.customer_id = r.customer_id AND b.brand = i.brand
    LEFT JOIN (SELECT customer_id, age_group, count(*) AS n FROM seen GROUP BY ALL) a
        ON a.customer_id = r.customer_id AND a.age_group = i.age_group
    LEFT JOIN (SELECT customer_id, category, count(*) AS n FROM seen GROUP BY ALL) c
        ON c.customer_id = r.customer_id AND c.category = i.category
    """


VAL_PAIRS = pairs(IN_VAL)

TRUTH_PAIRS = """(
    SELECT DISTINCT * FROM (SELECT customer_id, unnest(item_ids) AS item_id FROM ground_truth)
    WHERE item_id IS NOT NULL
)"""

NEW_TRUTH_PAIRS = f"(SELECT * FROM {TRUTH_PAIRS} EXCEPT SELECT * FROM {VAL_PAIRS})"

ACTIVE_TARGETS = f"""(
    SELECT customer_id FROM ground_truth INTERSECT SELECT customer_id FROM {VAL_PAIRS}
)"""
