"""DuckDB reference queries for the customer jobs."""

from basketwise.plans.shop_sql import (
    AFTER_HIST,
    IN_HIST,
    IN_VAL,
    VAL_PAIRS,
    bought,
    enriched_purchases,
)

ENRICHED_PURCHASES = f"SELECT * FROM {enriched_purchases(AFTER_HIST)}"

CUSTOMER_ITEM_HISTORY = f"""
SELECT customer_id, count(*) AS item_count, string_agg(item_id, ' ' ORDER BY item_id) AS item_list
FROM {VAL_PAIRS} GROUP BY customer_id
"""

FREQUENCY_FEATURES = f"""
SELECT DISTINCT customer_id, item_id, brand, age_group, category,
       count(*) OVER (PARTITION BY customer_id, brand)::DOUBLE AS brand_cnt,
       count(*) OVER (PARTITION BY customer_id, age_group)::DOUBLE AS age_cnt,
       count(*) OVER (PARTITION BY customer_id, category)::DOUBLE AS cat_cnt
FROM {enriched_purchases(IN_VAL)}
"""

DATED_PROFILES = f"""
SELECT customer_id, attribute, attr_value, count(*) AS purchase_count,
       max(created_date) AS last_date
FROM (
    SELECT customer_id, created_date, unnest(['brand', 'age_group', 'category']) AS attribute,
           unnest([brand, age_group, category]) AS attr_value
    FROM {enriched_purchases(IN_VAL)}
)
WHERE attr_value IS NOT NULL GROUP BY ALL
"""

CUSTOMER_PROFILES = f"SELECT * EXCLUDE (last_date) FROM ({DATED_PROFILES})"


def top_values(attribute: str, period: str) -> str:
    """Build a query for each customer's three most purchased ``attribute`` values in ``period``."""
    return f"""
    SELECT * FROM (
        SELECT customer_id, row_number() OVER (
                   PARTITION BY customer_id ORDER BY count(*) DESC, {attribute} NULLS LAST
               )::INT AS rank,
               {attribute}, count(*) AS purchase_count
        FROM {enriched_purchases(period)} GROUP BY customer_id, {attribute}
    ) WHERE rank <= 3
    """


CUSTOMER_TOP_CATEGORIES = top_values("category", IN_HIST)

CUSTOMER_PRICE_BANDS = f"""
SELECT *, mean_price - spread AS price_min, mean_price + spread AS price_max
FROM (
    SELECT customer_id, count(*) AS priced_rows, avg(price) AS mean_price,
           if(count(*) = 1, 0.3 * avg(price), stddev_samp(price)) AS spread
    FROM {enriched_purchases(AFTER_HIST)} WHERE price IS NOT NULL GROUP BY customer_id
)
"""

REPEAT_PURCHASE_ITEMS = f"""
SELECT * FROM (
    SELECT customer_id,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY count(*) DESC, item_id
           )::INT AS rank,
           item_id, count(*) AS purchase_count
    FROM {bought(AFTER_HIST)}
    GROUP BY customer_id, item_id HAVING count(*) >= 2
) WHERE rank <= 30
"""
