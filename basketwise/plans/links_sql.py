"""DuckDB SQL reference queries for the item link jobs."""

from basketwise.plans.shop_sql import AFTER_HIST, IN_VAL, VAL_PAIRS, bought, pairs


def links(period_filter: str, min_support: int = 3, links_per_item: int = 12) -> str:
    """Return SQL for each item's top co-purchase links in a period."""
    return f"""
    SELECT * FROM (
        WITH history AS {pairs(period_filter)}
        SELECT a.item_id AS item_id_source,
               row_number() OVER (
                   PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id
               )::INT AS rank,
               b.item_id AS item_id_rec, count(*) AS support
        FROM history a JOIN history b ON a.customer_id = b.customer_id AND a.item_id <> b.item_id
        GROUP BY a.item_id, b.item_id HAVING count(*) >= {min_support}
    ) WHERE rank <= {links_per_item}
    """


COPURCHASE_PAIRS = f"""
WITH history AS {VAL_PAIRS}
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
FROM history a JOIN history b ON a.customer_id = b.customer_id AND a.item_id < b.item_id
GROUP BY ALL HAVING count(*) >= 3
"""

ITEM_LINKS = links(IN_VAL)

_EARLY_LINKS = links(f"{IN_VAL} AND chunk_date <= DATE '2024-12-24'")

LINK_CHANGES = f"""
SELECT item_id_source, item_id_rec, o.rank AS old_rank, o.support AS old_support,
       n.rank AS new_rank, n.support AS new_support
FROM ({_EARLY_LINKS}) o FULL JOIN ({ITEM_LINKS}) n USING (item_id_source, item_id_rec)
"""

ITEM_LINK_CLUSTERS = f"""
WITH RECURSIVE links AS ({ITEM_LINKS}),
mutual AS (
    SELECT item_id_source, item_id_rec FROM links
    INTERSECT SELECT item_id_rec, item_id_source FROM links
),
reach(item_id, other) AS (
    SELECT item_id_source, item_id_source FROM links
    UNION SELECT item_id, item_id_rec FROM reach JOIN mutual ON other = item_id_source
)
SELECT item_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY item_id
"""

MULTI_HOP_ITEM_LINKS = f"""
WITH RECURSIVE links AS ({ITEM_LINKS}),
routes AS (
    SELECT item_id_source, item_id_rec, 1 AS hops FROM links
    UNION ALL
    SELECT r.item_id_source, l.item_id_rec, hops + 1
    FROM routes r JOIN links l ON r.item_id_rec = l.item_id_source WHERE hops < 3
)
SELECT item_id_source, item_id_rec, hops, count(*) AS paths
FROM routes WHERE item_id_source <> item_id_rec
GROUP BY item_id_source, item_id_rec, hops
QUALIFY hops = min(hops) OVER (PARTITION BY item_id_source, item_id_rec)
"""

NEXT_ITEM_TRANSITIONS = f"""
SELECT item_id, next_item_id, count(*) AS transitions
FROM (
    SELECT item_id, lead(item_id) OVER (
               PARTITION BY customer_id ORDER BY created_date, item_id) AS next_item_id
    FROM {bought(AFTER_HIST)}
)
WHERE next_item_id IS NOT NULL GROUP BY ALL
"""

TOP_SUCCESSORS = f"""
SELECT * FROM (
    SELECT item_id,
           row_number() OVER (
               PARTITION BY item_id ORDER BY transitions DESC, next_item_id
           )::INT AS rank,
           next_item_id, transitions
    FROM ({NEXT_ITEM_TRANSITIONS})
) WHERE rank <= 50
"""
