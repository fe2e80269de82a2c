"""DuckDB SQL reference queries for the loading jobs."""

from basketwise.plans.shop_sql import DATED, IN_HIST, IN_RECENT, IN_VAL, SPLIT

TABLE_SUMMARIES = """
SELECT 'item_catalog' AS table_name, count(*) AS row_count, count(DISTINCT item_id) AS id_count,
       min(created_date) AS first_date, max(created_date) AS last_date
FROM item_catalog
UNION ALL
SELECT 'user_accounts', count(*), count(DISTINCT customer_id), min(created_date), max(created_date)
FROM user_accounts
UNION ALL
SELECT 'purchases', count(*), count(DISTINCT customer_id), min(created_date), max(created_date)
FROM purchases
"""

INPUT_VALIDATION_REPORT = """
SELECT 'null_customer' AS check_name, count(*) AS checked, count(*) - count(customer_id) AS failed
FROM purchases
UNION ALL SELECT 'null_item', count(*), count(*) - count(item_id) FROM purchases
UNION ALL SELECT 'null_date', count(*), count(*) - count(created_date) FROM purchases
UNION ALL SELECT 'unknown_item', count(*),
    count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM item_catalog)) FROM purchases
UNION ALL SELECT 'unknown_customer', count(*),
    count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM user_accounts))
    FROM purchases
UNION ALL SELECT 'late_row', count(*), count(*) FILTER (chunk_date > created_date::DATE)
    FROM purchases
UNION ALL SELECT 'repeated_row', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) FROM purchases
UNION ALL SELECT 'null_attribute', count(*), count(*) - count(brand || category || age_group)
    FROM item_catalog
UNION ALL SELECT 'null_price', count(*), count(*) - count(price) FROM item_catalog
UNION ALL SELECT 'null_gp', count(*), count(*) - count(gp) FROM item_catalog
UNION ALL SELECT 'repeated_item', count(*), count(*) - count(DISTINCT item_id) FROM item_catalog
UNION ALL SELECT 'repeated_customer', count(*), count(*) - count(DISTINCT customer_id)
    FROM user_accounts
"""

PURCHASE_TIME_SPLIT = f"""
SELECT customer_id, item_id, created_date, quantity, discount, {SPLIT} AS split
FROM purchases WHERE {DATED}
"""

MONTHLY_ROW_COUNTS = """
SELECT date_trunc('month', created_date)::DATE AS created_month, count(*) AS row_count
FROM purchases GROUP BY ALL
"""

_IS_VALID_TIMESTAMP = r"""
regexp_full_match(f.created_date, '\d\d\d\d-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
AND f.created_date[1:4] <> '0000' AND f.created_date[12:13] < '24'
"""

TEXT_DATE_SPLIT = f"""
WITH parsed AS (
    SELECT customer_id, item_id, try_cast(created_date AS TIMESTAMP) AS created_date
    FROM purchase_feed f
    WHERE {_IS_VALID_TIMESTAMP}
)
SELECT *, {SPLIT} AS split FROM parsed WHERE {DATED}
"""

LATEST_DELIVERIES = """
SELECT * FROM purchase_feed QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY chunk_date)
"""

CONSOLIDATED_PURCHASES = f"""
SELECT *, 'main' AS exporter FROM purchases
UNION ALL
SELECT customer_id, item_id, if({_IS_VALID_TIMESTAMP}, try_cast(created_date AS TIMESTAMP), NULL),
       quantity, discount, chunk_date, 'feed'
FROM ({LATEST_DELIVERIES}) f
"""

SPLIT_OVERLAP_REPORT = f"""
SELECT count(*) FILTER ({IN_HIST}) AS hist_rows,
       count(*) FILTER ({IN_RECENT}) AS recent_rows,
       count(*) FILTER ({IN_VAL}) AS val_rows,
       count(*) - count(created_date) AS undated_rows,
       count(DISTINCT customer_id) FILTER ({IN_HIST}) AS hist_customers,
       count(DISTINCT customer_id) FILTER ({IN_RECENT}) AS recent_customers,
       count(DISTINCT customer_id) FILTER (
           {IN_RECENT} AND customer_id IN (SELECT customer_id FROM purchases WHERE {IN_HIST})
       ) AS shared_customers
FROM purchases
"""
