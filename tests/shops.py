"""Builders for small shop datasets. All test data is synthetic, including the malformed files."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from basketwise.settings import HIST_END, RECENT_END
from basketwise.sources.schemas import COLUMNS, schema_of

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_TYPES.items()
}

WALK_IN_CUSTOMER_ID = 900_001


def arrow_table(table_name, rows):
    """Build an Arrow input table from row dicts, filling missing columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[table_name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows), schema_of(table_name))


def history_of(spark, baskets):
    """Build a purchase history in which each customer bought each item in their basket once."""
    rows = [
        (customer_id, item_id, 1)
        for customer_id, items in baskets.items()
        for item_id in items
    ]
    return spark.createDataFrame(
        rows, "customer_id bigint, item_id string, purchase_count bigint"
    )


def write_shop(data_dir, **tables):
    """Write all input tables to data_dir as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_purchase(
    customer_id, item_id, timestamp, quantity=1.0, discount=0.0, chunk_date=None
):
    created_at = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return {
        "customer_id": customer_id,
        "item_id": item_id,
        "created_date": created_at,
        "quantity": quantity,
        "discount": discount,
        "chunk_date": chunk_date
        or (created_at.date() if created_at else date(2024, 12, 1)),
    }


def random_tree(rng, tree_id, depth=3):
    """Generate a decision tree that may have redundant splits or unreachable branches."""
    nodes = []

    def build_subtree(level):
        node_index = len(nodes)
        nodes.append((0, 0.0, -1, -1, rng.randint(-64, 64) / 256))
        if level < depth and rng.random() < 0.85:
            feature = rng.randint(1, 3)
            threshold = rng.choice([0, 1, 1.5, 2, 3, 5, 40])
            nodes[node_index] = (
                feature,
                float(threshold),
                build_subtree(level + 1),
                build_subtree(level + 1),
                9.0,
            )
        return node_index

    build_subtree(0)
    columns = list(COLUMNS["prior_ranker"])[1:]
    return {"tree_id": tree_id} | dict(zip(columns, map(list, zip(*nodes))))


def generate_edge_case_tables(seed=1):
    """Generate input tables with ties, nulls, duplicates, unusual strings and skewed keys: one
    customer accounts for a third of the purchases and one item for another third."""
    rng = random.Random(seed)
    item_ids = [
        "007",
        "7",
        "k1",
        "K1",
        "é",
        "é",
        "～",
        "\U0001f600",
        "a,b",
        'q"t',
        "null",
    ]
    item_ids += [f"{number:04d}" for number in range(260)]
    customer_ids = [0, 5_000_000_000_001, *range(1, 45)]
    purchases = _random_purchases(
        rng, [*item_ids[:150], "SVC-1", *item_ids[150:250], "gone"], customer_ids
    )
    target_ids = [WALK_IN_CUSTOMER_ID, *customer_ids[:34], *range(100, 108)]
    return {
        "item_catalog": [_random_item(rng, item_id) for item_id in item_ids],
        "purchases": purchases,
        "purchase_feed": [_random_feed_row(rng, row) for row in purchases[:300]],
        "user_accounts": [
            {
                "customer_id": rng.choice(customer_ids),
                "created_date": _maybe_null(rng, _random_timestamp(rng)),
            }
            for _ in range(60)
        ],
        "ground_truth": [
            {
                "customer_id": target_id,
                "item_ids": _maybe_null(
                    rng, _random_sample(rng, [None, *item_ids[:30]], 6), 0.1
                ),
            }
            for target_id in target_ids
        ],
        "prior_rec_files": _random_list_files(rng, item_ids, target_ids),
        "prior_submission": _random_submission(rng, item_ids, [*target_ids, 777]),
        "prior_ranker": [random_tree(rng, 100 - number) for number in range(12)],
    }


def _maybe_null(rng, value, null_probability=0.04):
    return None if rng.random() < null_probability else value


def _random_sample(rng, values, max_size):
    return rng.choices(values, k=rng.randint(0, max_size))


def _random_timestamp(rng):
    if rng.random() < 0.06:
        cutoff = rng.choice([HIST_END, RECENT_END])
        return cutoff + timedelta(microseconds=rng.choice([0, 1, 500_000, 1_000_000]))
    month, day = rng.choice([(7, 9), *product((9, 10, 11, 12, 12), (2, 23, 30))])
    return datetime(2024, month, day, rng.choice([0, 23]), rng.choice([0, 9, 10, 59]))


def _random_item(rng, item_id):
    return {
        "item_id": item_id,
        "brand": rng.choice(["Acme"] * 5 + ["acme", "Acme ", "", "a|b", "Zed", None]),
        "category": rng.choice(["toys"] * 4 + ["Toys", "food", "Acme", "", None]),
        "age_group": rng.choice(["0-1", "2-3", "", None]),
        "price": rng.choice([0.0, 0.1, 9.9, 10.0, 10.0, 13.0, 7.0, 250.0, None]),
        "gp": rng.choice([-1.0, 5.0, 5.0, 8.0]) if rng.random() < 0.06 else None,
        "created_date": rng.choice(
            [None, datetime(2024, 12, 2)] * 20 + [datetime(2025, 1, 9)]
        ),
    }


def _random_purchases(rng, item_ids, customer_ids):
    rows = []
    for _ in range(2200):
        timestamp = _maybe_null(rng, _random_timestamp(rng))
        customer_id = customer_ids[
            min(int(rng.expovariate(0.09)), len(customer_ids) - 1)
        ]
        item_id = rng.choice(
            [item_ids[0], item_ids[min(int(rng.expovariate(0.04)), len(item_ids) - 1)]]
        )
        if rng.random() < 1 / 3:
            customer_id = WALK_IN_CUSTOMER_ID
            item_id = rng.choice(item_ids)
        arrival_date = (timestamp or _random_timestamp(rng)).date() + timedelta(
            days=rng.choice([0] * 9 + [20])
        )
        quantity = rng.choice([1.0, 2.5, 0.0, -1.0, None])
        discount = rng.choice([0.0, 3.0, None])
        row = make_purchase(
            _maybe_null(rng, customer_id),
            _maybe_null(rng, item_id),
            timestamp,
            quantity,
            discount,
            arrival_date,
        )
        rows += [row] * rng.choice([1] * 12 + [2, 4])
    # Add a customer with only uncatalogued items, and a discounted item whose purchases all have
    # a null customer_id.
    rows += [make_purchase(100, "SVC-1", "2024-12-05")]
    rows += [make_purchase(None, "unlisted", "2024-12-05", discount=1.0)] * 40
    rng.shuffle(rows)
    return rows


def _random_feed_row(rng, row):
    timestamp = row["created_date"]
    date_strings = [
        None,
        "",
        "2024-02-30",
        "2024-11",
        " 2024-11-02",
        "2024-11-02 24:00:00",
        "0000-01-01",
    ]
    if timestamp is not None:
        date_strings += [
            timestamp.isoformat(),
            timestamp.isoformat(" "),
            timestamp.date().isoformat(),
        ] * 8
    delivery_numbers = [1] * 12 + [0, 2, 5]
    return row | {
        "created_date": rng.choice(date_strings),
        "delivery_no": rng.choice(delivery_numbers),
    }


def _random_list_files(rng, item_ids, target_ids):
    customer_keys = [*map(str, target_ids[::2]), "guest-4", "0003", "888"]
    payloads = [
        None,
        "",
        '{"1": ["7"',
        '{"1": [1.5]}',
        '{"2": "7"}',
        '["7"]',
        '{"5": ["7"]} x',
        "{}",
    ]
    for _ in range(9):
        recommendations = {
            key: _random_sample(rng, [None, 7, *item_ids[:30]], 16)
            for key in rng.sample(customer_keys, 4)
        }
        payloads.append(json.dumps(recommendations, indent=rng.choice([None, 2])))
    payloads.append('{"4": ["7"], "2": [null], "4": []}')
    return [
        {"file_name": f"warm_{n:02d}.json", "json_text": text}
        for n, text in enumerate(payloads)
    ]


def _random_submission(rng, item_ids, customer_ids):
    lines = [
        "customer_id,prediction",
        None,
        "",
        "12",
        "1,7,7",
        "x1,7",
        '2,7"',
        '"3,7',
        "4,",
    ]
    for customer_id in rng.choices(customer_ids, k=55):
        prediction = " ".join(_random_sample(rng, ["", "gone", *item_ids[:25]], 15))
        quoted = '"' + prediction.replace('"', '""') + '"'
        lines.append(
            rng.choice([f"{customer_id},{prediction}", f'"{customer_id}",{quoted}'])
        )
    rng.shuffle(lines)
    return [
        {"line_no": 3 * index, "csv_text": line} for index, line in enumerate(lines)
    ]
