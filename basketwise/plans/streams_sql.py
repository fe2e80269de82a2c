"""DuckDB reference queries for the final results of the streaming jobs."""

from basketwise.plans.items_sql import ITEM_POPULARITY
from basketwise.plans.links_sql import links
from basketwise.plans.shop_sql import DATED, IN_RECENT, IN_VAL, SPLIT, bought

SPLIT_CHUNK_COUNTS = f"""
SELECT {SPLIT} AS split, chunk_date, count(*) AS row_count,
       min(created_date) AS first_date, max(created_date) AS last_date
FROM purchases GROUP BY ALL
"""

CUSTOMER_HISTORY = f"""
SELECT customer_id, item_id, count(*) AS purchase_count, min(created_date) AS first_date,
       max(created_date) AS last_date, count(*) >= 2 AS reorder
FROM {bought(DATED)} GROUP BY customer_id, item_id
"""

POPULARITY_SCORES = (
    f"SELECT * EXCLUDE (category, total_quantity) FROM ({ITEM_POPULARITY})"
)

WEEKLY_BEST_SELLERS = f"""
SELECT * FROM (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, item_id)::INT AS rank,
           item_id, count(*) AS purchase_count
    FROM (SELECT date_trunc('week', created_date)::DATE AS week_start, item_id FROM purchases)
    WHERE week_start IS NOT NULL AND item_id IS NOT NULL
    GROUP BY week_start, item_id
) WHERE rank <= 100
"""

TRIGGERED_SUGGESTIONS = f"""
SELECT customer_id, item_id_rec AS item_id, count(*) AS triggers,
       min(created_date) AS first_date, max(support) AS support
FROM {bought(IN_VAL)} p JOIN ({links(IN_RECENT)}) ON p.item_id = item_id_source
GROUP BY customer_id, item_id_rec
"""
