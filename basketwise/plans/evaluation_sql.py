"""DuckDB reference queries for the evaluation jobs."""

from basketwise.plans import candidates_sql, serving_sql, training_sql
from basketwise.plans.imports_sql import (
    LAST_RECORDS,
    SUBMISSION_ROWS,
    WARM_LIST_ROWS,
    WARM_LISTS,
)
from basketwise.plans.items_sql import BUSINESS_CANDIDATES, POPULAR_CANDIDATES
from basketwise.plans.links_sql import links
from basketwise.plans.shop_sql import (
    ACTIVE_TARGETS,
    AFTER_HIST,
    DATED,
    IN_RECENT,
    IN_VAL,
    NEW_TRUTH_PAIRS,
    SPLIT,
    TRUTH_PAIRS,
    VAL_PAIRS,
    bought,
    enriched_purchases,
    pairs,
)

_P_AT_10 = "hits / nullif(10 * customers, 0) AS p_at_10"

_FILTER_MODES = "(VALUES (true), (false)) modes(filter_bought)"

_RELEVANT_BY_FILTER = f"""(
    SELECT true AS filter_bought, * FROM {NEW_TRUTH_PAIRS}
    UNION ALL SELECT false, * FROM {TRUTH_PAIRS}
)"""

_MONTHLY_PAIRS = f"""(
    SELECT DISTINCT date_trunc('month', created_date)::DATE AS month_start, customer_id, item_id
    FROM {bought(DATED)}
)"""

TARGET_SEGMENTS = f"""
SELECT *, CASE WHEN has_list THEN 'warm' WHEN has_history THEN 'semi_cold'
               ELSE 'pure_cold' END AS segment
FROM (
    SELECT customer_id, coalesce(list_unique(item_ids), 0)::BIGINT AS truth_items,
           customer_id IN (SELECT customer_id FROM ({WARM_LIST_ROWS})) AS has_list,
           customer_id IN (SELECT customer_id FROM {VAL_PAIRS}) AS has_history
    FROM ground_truth
)
"""

CUSTOMER_PRECISION = f"""
WITH fresh AS {NEW_TRUTH_PAIRS},
wanted AS (FROM fresh UNION ALL FROM {TRUTH_PAIRS} ANTI JOIN fresh USING (customer_id)),
top AS (SELECT DISTINCT customer_id, item_id FROM ({SUBMISSION_ROWS}) WHERE rank <= 10),
found AS (FROM top INTERSECT FROM wanted)
SELECT *, hits / 10 AS p_at_10
FROM (
    SELECT customer_id, customer_id NOT IN (SELECT customer_id FROM fresh) AS repurchase_only,
           (SELECT count(*) FROM wanted WHERE customer_id = g.customer_id) AS relevant,
           (SELECT count(*) FROM top WHERE customer_id = g.customer_id) AS predicted,
           (SELECT count(*) FROM found WHERE customer_id = g.customer_id) AS hits
    FROM ground_truth g
)
"""

PRECISION_BY_SEGMENT = f"""
WITH scored AS (FROM ({CUSTOMER_PRECISION}) JOIN ({TARGET_SEGMENTS}) USING (customer_id))
SELECT *, {_P_AT_10}
FROM (
    SELECT eval_mode, g.segment, count(s.customer_id) AS customers,
           coalesce(sum(s.hits), 0)::BIGINT AS hits,
           count(*) FILTER (s.repurchase_only) AS repurchase_only
    FROM (VALUES ('new_only'), ('with_repurchase')) m(eval_mode)
    CROSS JOIN (VALUES ('warm'), ('semi_cold'), ('pure_cold'), ('all')) g(segment)
    LEFT JOIN scored s ON g.segment IN (s.segment, 'all')
                      AND (eval_mode = 'with_repurchase' OR NOT s.repurchase_only)
    GROUP BY eval_mode, g.segment
)
"""

WARM_LIST_PRECISION = f"""
WITH evaluated AS (FROM {ACTIVE_TARGETS} SEMI JOIN ({WARM_LISTS}) USING (customer_id)),
wanted AS (FROM {_RELEVANT_BY_FILTER} SEMI JOIN evaluated USING (customer_id)),
found AS (FROM wanted JOIN ({WARM_LIST_ROWS}) USING (customer_id, item_id) WHERE rank <= 10)
SELECT *, {_P_AT_10}
FROM (
    SELECT filter_bought, customers,
           (SELECT count(*) FROM ground_truth) - customers AS cold_customers,
           customers - (SELECT count(DISTINCT customer_id) FROM wanted
                        WHERE filter_bought = modes.filter_bought) AS skipped,
           (SELECT count(*) FROM found WHERE filter_bought = modes.filter_bought) AS hits
    FROM {_FILTER_MODES}, (SELECT count(*) AS customers FROM evaluated)
)
"""

CANDIDATE_SOURCE_PRECISION = f"""
WITH served AS {ACTIVE_TARGETS},
truth AS (SELECT *, true AS hit FROM {TRUTH_PAIRS} SEMI JOIN served USING (customer_id)),
offers AS (
    SELECT 'bought_together' AS source, customer_id, item_id
        FROM ({candidates_sql.BOUGHT_TOGETHER_CANDIDATES})
    UNION ALL SELECT 'collaborative', customer_id, item_id
        FROM ({candidates_sql.COLLABORATIVE_CANDIDATES})
    UNION ALL SELECT 'content', customer_id, item_id FROM ({candidates_sql.CONTENT_CANDIDATES})
    UNION ALL SELECT 'reorder', customer_id, item_id FROM ({candidates_sql.REORDER_CANDIDATES})
    UNION ALL SELECT 'business', customer_id, item_id FROM served, ({BUSINESS_CANDIDATES})
    UNION ALL SELECT 'popular', customer_id, item_id
        FROM served, ({POPULAR_CANDIDATES}) WHERE rank <= 30
),
marked AS (
    SELECT source, customer_id, hit, is_new,
           count(*) OVER (PARTITION BY customer_id, item_id) AS sources
    FROM offers SEMI JOIN served USING (customer_id)
    LEFT JOIN truth USING (customer_id, item_id)
    LEFT JOIN (SELECT *, true AS is_new FROM {NEW_TRUTH_PAIRS}) USING (customer_id, item_id)
)
SELECT *, hits / nullif(proposals, 0) AS hit_rate,
       hits / nullif((SELECT count(*) FROM truth), 0) AS recall
FROM (
    SELECT source, count(customer_id) AS proposals, count(hit) AS hits, count(is_new) AS new_hits,
           count(hit) FILTER (sources = 1) AS sole_hits
    FROM (VALUES ('bought_together'), ('collaborative'), ('content'), ('reorder'), ('business'),
                 ('popular')) s(source)
    LEFT JOIN marked USING (source) GROUP BY source
)
"""

CANDIDATE_BUDGET_RECALL = f"""
WITH truth AS (
    SELECT *, true AS hit FROM {TRUTH_PAIRS} SEMI JOIN {ACTIVE_TARGETS} USING (customer_id)
)
SELECT *, hits / nullif(truth_pairs, 0) AS recall
FROM (
    SELECT budget, count(item_id) AS candidates, count(hit) AS hits,
           count(DISTINCT customer_id) FILTER (hit) AS customers_hit,
           (SELECT count(*) FROM truth) AS truth_pairs
    FROM (VALUES (50), (100), (200)) b(budget)
    LEFT JOIN ({candidates_sql.CANDIDATES_BY_BUDGET}) USING (budget)
    LEFT JOIN truth USING (customer_id, item_id) GROUP BY budget
)
"""

COLD_LIST_PERIOD_COMPARISON = f"""
WITH cold AS (SELECT customer_id FROM ground_truth EXCEPT FROM {ACTIVE_TARGETS}),
lists AS (
    SELECT split, item_id FROM (SELECT {SPLIT} AS split, item_id FROM purchases)
    WHERE item_id IS NOT NULL GROUP BY split, item_id
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, item_id) <= 10
),
found AS (FROM cold JOIN {TRUTH_PAIRS} USING (customer_id) JOIN lists USING (item_id))
SELECT *, {_P_AT_10}
FROM (
    SELECT split, (SELECT count(*) FROM cold) AS customers, count(item_id) AS hits
    FROM (VALUES ('hist'), ('recent'), ('val')) s(split) LEFT JOIN found USING (split)
    GROUP BY split
)
"""

MONTHLY_REPURCHASE_REPORT = f"""
WITH monthly AS {_MONTHLY_PAIRS},
visits AS (
    SELECT m.month_start, m.customer_id, count(*) AS items, count(earlier.item_id) AS repeats,
           min(m.month_start) OVER (PARTITION BY m.customer_id) AS first_month
    FROM monthly m LEFT JOIN monthly earlier
      ON earlier.customer_id = m.customer_id AND earlier.item_id = m.item_id
     AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
    GROUP BY m.month_start, m.customer_id
)
SELECT month_start, count(*) AS customers,
       count(*) FILTER (first_month = month_start) AS new_customers,
       count(*) FILTER (items = repeats) AS repurchase_only, sum(items)::BIGINT AS pairs,
       sum(repeats)::BIGINT AS repurchase_pairs, sum(repeats) / sum(items) AS repurchase_share
FROM visits GROUP BY month_start
"""

MONTHLY_LINK_BACKTEST = f"""
WITH monthly AS {_MONTHLY_PAIRS},
later AS (SELECT * REPLACE ((month_start - INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly),
edges AS (
    SELECT month_start, a.item_id, b.item_id AS partner, count(*) AS support
    FROM monthly a JOIN monthly b USING (month_start, customer_id) WHERE a.item_id <> b.item_id
    GROUP BY month_start, a.item_id, b.item_id HAVING count(*) >= 3
    QUALIFY row_number() OVER (
        PARTITION BY month_start, a.item_id ORDER BY count(*) DESC, b.item_id) <= 12
),
loyal AS (
    SELECT month_start, customer_id FROM monthly
    INTERSECT SELECT month_start, customer_id FROM later
),
offers AS (
    SELECT month_start, customer_id, partner AS item_id, max(support) AS support
    FROM monthly SEMI JOIN loyal USING (month_start, customer_id)
    JOIN edges USING (month_start, item_id)
    GROUP BY month_start, customer_id, partner
),
lists AS (
    FROM offers ANTI JOIN monthly USING (month_start, customer_id, item_id)
    QUALIFY row_number() OVER (
        PARTITION BY month_start, customer_id ORDER BY support DESC, item_id) <= 10
),
found AS (FROM lists JOIN later USING (month_start, customer_id, item_id))
SELECT *, {_P_AT_10}
FROM (
    SELECT month_start,
           (SELECT count(*) FROM edges WHERE month_start = m.month_start) AS links,
           (SELECT count(*) FROM loyal WHERE month_start = m.month_start) AS customers,
           (SELECT count(*) FROM lists WHERE month_start = m.month_start) AS recommended,
           (SELECT count(*) FROM found WHERE month_start = m.month_start) AS hits
    FROM (SELECT month_start FROM monthly INTERSECT SELECT month_start FROM later) m
)
"""


def _link_setting_metrics(min_support: int, links_per_item: int) -> str:
    return f"""(
    WITH edges AS ({links(IN_VAL, min_support, links_per_item)}),
    offers AS (
        SELECT customer_id, item_id_rec AS item_id
        FROM ground_truth JOIN {VAL_PAIRS} h USING (customer_id)
        JOIN edges ON h.item_id = item_id_source
        EXCEPT FROM {VAL_PAIRS}
    )
    SELECT {min_support} AS min_support, {links_per_item} AS links_per_item,
           (SELECT count(*) FROM edges) AS links, count(*) AS proposals, count(t.item_id) AS hits,
           count(t.item_id) / nullif(count(*), 0) AS hit_rate
    FROM offers LEFT JOIN {TRUTH_PAIRS} t USING (customer_id, item_id)
    )"""


LINK_SETTING_SWEEP = " UNION ALL ".join(
    _link_setting_metrics(support, count)
    for support in (2, 3, 5, 10)
    for count in (6, 12, 24)
)


def _link_setting_hits(min_support: int, links_per_item: int) -> str:
    return f"""
    SELECT {min_support} AS min_support, {links_per_item} AS links_per_item, count(*) AS hits
    FROM (
        FROM (
            SELECT customer_id, item_id_rec AS item_id, max(support) AS support
            FROM {pairs(IN_RECENT)} h
            JOIN ({links(IN_RECENT, min_support, links_per_item)}) ON item_id_source = h.item_id
            GROUP BY customer_id, item_id_rec
        ) ANTI JOIN {pairs(IN_RECENT)} USING (customer_id, item_id)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY support DESC, item_id) <= 10
    ) SEMI JOIN {VAL_PAIRS} USING (customer_id, item_id)
    """


LINK_SETTING_HITS = " UNION ALL ".join(
    _link_setting_hits(min_support, count)
    for min_support in (2, 3, 5, 10)
    for count in (6, 12, 24)
)

RECOMMENDATION_COVERAGE = f"""
WITH shown AS (
    SELECT item_id, count(*) AS n FROM ({serving_sql.LINK_BOOSTED_RECOMMENDATIONS}) GROUP BY ALL
),
sold AS (SELECT item_id, count(*) AS n FROM purchases WHERE {IN_VAL} GROUP BY ALL)
SELECT *, recommended_items / catalog_items AS coverage,
       slots / nullif(sum(slots) OVER (), 0) AS slot_share,
       purchase_count / nullif(sum(purchase_count) OVER (), 0) AS purchase_share
FROM (
    SELECT category, count(*) AS catalog_items, count(shown.n) AS recommended_items,
           coalesce(sum(shown.n), 0)::BIGINT AS slots,
           coalesce(sum(sold.n), 0)::BIGINT AS purchase_count
    FROM item_catalog LEFT JOIN shown USING (item_id) LEFT JOIN sold USING (item_id)
    GROUP BY category
)
"""

RECOMMENDER_HEAD_TO_HEAD = f"""
WITH served AS (
    SELECT customer_id FROM ground_truth INTERSECT SELECT customer_id FROM {enriched_purchases(IN_VAL)}
),
cases AS (
    FROM (VALUES ('link_boosted'), ('popular_pool'), ('selector')) r(recommender), {_FILTER_MODES}
),
lists AS (
    SELECT 'link_boosted' AS recommender, customer_id, item_id
        FROM ({serving_sql.LINK_BOOSTED_RECOMMENDATIONS})
    UNION ALL SELECT 'popular_pool', customer_id, item_id
        FROM ({serving_sql.POPULAR_POOL_RECOMMENDATIONS})
    UNION ALL SELECT 'selector', customer_id, item_id FROM ({serving_sql.SELECTOR_RECOMMENDATIONS})
),
found AS (FROM lists JOIN {_RELEVANT_BY_FILTER} USING (customer_id, item_id)),
tallies AS (
    SELECT recommender, filter_bought, customer_id, count(item_id) AS n
    FROM (FROM cases, served) LEFT JOIN found USING (recommender, filter_bought, customer_id)
    GROUP BY ALL
),
duels AS (
    SELECT a.recommender, filter_bought, customer_id, a.n, max(b.n) AS rival
    FROM tallies a JOIN tallies b USING (filter_bought, customer_id)
    WHERE a.recommender <> b.recommender GROUP BY ALL
)
SELECT *, {_P_AT_10}
FROM (
    SELECT recommender, filter_bought, count(customer_id) AS customers,
           coalesce(sum(n), 0)::BIGINT AS hits, count(*) FILTER (n > rival) AS wins
    FROM cases LEFT JOIN duels USING (recommender, filter_bought) GROUP BY ALL
)
"""

TARGET_OUTCOMES = f"""
SELECT customer_id, segment, prediction, repurchase_only, relevant, hits, p_at_10
FROM ({CUSTOMER_PRECISION}) JOIN ({TARGET_SEGMENTS}) USING (customer_id)
LEFT JOIN ({LAST_RECORDS}) USING (customer_id)
"""

MISSED_PURCHASE_CAUSES = f"""
SELECT customer_id, item_id,
       CASE WHEN rank <= 10 THEN 'hit' WHEN rank > 10 THEN 'outranked'
            WHEN customer_id NOT IN {ACTIVE_TARGETS} THEN 'cold_customer'
            WHEN item_id NOT IN (SELECT item_id FROM {bought(AFTER_HIST)}) THEN 'unsold_item'
            ELSE 'not_proposed' END AS outcome,
       strategy, rank AS place
FROM {TRUTH_PAIRS} LEFT JOIN ({serving_sql.RANKED_CANDIDATES}) USING (customer_id, item_id)
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT true AS train, brand_cnt, age_cnt, cat_cnt FROM ({training_sql.TRAINING_SET})
    UNION ALL SELECT false, brand_cnt, age_cnt, cat_cnt FROM ({candidates_sql.CANDIDATE_FEATURES})
),
gaps AS (
    SELECT *, abs(sum(train::INT) OVER up_to / nullif(sum(train::INT) OVER whole, 0)
        - sum(1 - train::INT) OVER up_to / nullif(sum(1 - train::INT) OVER whole, 0)) AS gap
    FROM (UNPIVOT sides ON brand_cnt, age_cnt, cat_cnt INTO NAME feature VALUE v)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, count(*) FILTER (train) AS train_rows, count(*) FILTER (NOT train) AS serving_rows,
       avg(v) FILTER (train) AS train_mean, avg(v) FILTER (NOT train) AS serving_mean,
       avg((v = 0)::INT) FILTER (train) AS train_zero_share,
       avg((v = 0)::INT) FILTER (NOT train) AS serving_zero_share, max(gap) AS distance
FROM (VALUES ('brand_cnt'), ('age_cnt'), ('cat_cnt')) names(feature) LEFT JOIN gaps USING (feature)
GROUP BY feature
"""
