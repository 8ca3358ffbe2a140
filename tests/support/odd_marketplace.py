"""A small marketplace dataset in which nearly every row is an edge case.

All names, comments and corrupted values are synthetic test data. They are sampled from small pools so that
null, duplicate and orphaned keys, ties and unparseable values all occur frequently.
"""

import random
from datetime import UTC, datetime, timedelta

from marketstrata.sources.declarations import PRODUCTS
from tests.support.inputs import make_file_record

UNPARSEABLE_VALUES = [
    None,
    "",
    "  ",
    "n/d",
    "12,50",
    "NaN",
    "2018-02-30",
    "2018-03",
    " 2018-03-01",
]
AMOUNTS = [
    "10",
    "10.00",
    "0",
    "-5.5",
    "12.345",
    " 7.1 ",
    "1.2e2",
    "99.99",
    "250",
    "123456789.1",
]
ZIP_PREFIXES = [
    "01873",
    "1873",
    " 1873 ",
    "2000",
    "2000.4",
    "30000",
    "40000",
    "50000",
    "60000",
    "70000",
    "01873-000",
    None,
]
STATES = ["VQ", "VQ", "VQ ", "vq", "TZ", "TZ", "ZN", "", None]
CITIES = [
    "são joão",
    "são joão",
    "SAO-JOAO",
    " porto ",
    "porto\t",
    "porto ",
    "",
    None,
]
CATEGORIES = ["cestos", "cestos ", "CESTOS", "redes", "bancos", "panelas", "", None]
STATUSES = ["delivered"] * 6 + [
    " delivered ",
    "DELIVERED",
    "shipped",
    "canceled",
    "unavailable",
    "",
    None,
]
COMMENTS = [
    None,
    "",
    "  ",
    "Não chegou!",
    "não CHEGOU\r\nainda",
    'Ótimo, "perfeito" 📦',
    "?!",
    "ruim " * 3000 + "fim",
]

EDGE_CASE_FILES = [
    make_file_record(
        1,
        "sellers_dataset.csv",
        'seller_id,seller_city\r\n a , " b,""c""\r\n" \r\nNULL,"NULL"\r\nnull,\r\n',
    ),
    make_file_record(
        1,
        "orders_dataset.csv",
        '"Order Status ",order_id,2nd export-tag\nshipped,o"1\\,x\n,,\n,,',
    ),
    make_file_record(
        1,
        "order_reviews_dataset.csv",
        'review_id,review_comment_message\nr1,"um\n\ndois 📦"\nr1,a\rb\n',
    ),
    make_file_record(
        1,
        "category_translation_dataset.csv",
        "﻿product_category_name\ncestos\n\nredes\n",
    ),
    make_file_record(1, "customers_dataset.csv", "customer_id,Observação (nº)"),
    make_file_record(1, "products_dataset.csv", ""),
    make_file_record(1, "notes.txt", ""),
    make_file_record(2, "sellers_dataset.csv", 'seller_id\n"open'),
    make_file_record(2, "orders_dataset.csv", 'order_id,customer_id\n"a"b,c\n'),
    make_file_record(2, "order_reviews_dataset.csv", "review_id,order_id\nr1,o1\n\n"),
    make_file_record(2, "customers_dataset.csv", "customer id,Customer-Id\na,b\n"),
    make_file_record(2, "products_dataset.csv", "product_id,_loaded_at\n"),
    make_file_record(2, "order_items_dataset.csv", "order_id,\no1,\n"),
    make_file_record(2, "order_payments_dataset.csv", "order_id\no1,1\n"),
    make_file_record(2, "geolocation_dataset.csv", "\n"),
    make_file_record(3, "Orders_Dataset.csv", "order_id\no1\n"),
]


def generate_edge_case_tables(seed=7):
    """Generate edge-case rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_key(prefix, cardinality):
        return (
            choice([None, "", f"{prefix}1 "])
            if rng.random() < 0.08
            else f"{prefix}{rng.randrange(cardinality)}"
        )

    def maybe_corrupt(value):
        return choice(UNPARSEABLE_VALUES) if rng.random() < 0.12 else value

    def make_timestamp():
        return datetime(2018, 8, 20) + timedelta(
            days=7 * rng.randrange(16), minutes=choice([0, 0, 30, 1439])
        )

    def to_raw_timestamp(ts):
        return maybe_corrupt(
            choice(
                [
                    f"{ts}",
                    f"{ts}",
                    f"{ts:%Y-%m-%d}",
                    f"{ts:%Y-%m-%dT%H:%M}",
                    f"{ts}.25-03:00 ",
                ]
            )
        )

    def make_rows(count, row_factory):
        load_times = [
            datetime(2018, 10, 19, tzinfo=UTC) + timedelta(days=days)
            for days in (0, 7, 43, 60, 74, 99)
        ]
        base_rows = [row_factory() for _ in range(count)]
        return [
            {**row, "_loaded_at": choice(load_times)}
            for row in base_rows + base_rows[: count // 10]
        ]

    def make_order():
        purchased_at = make_timestamp()
        day_offsets = {
            "order_purchase_timestamp": [0],
            "order_approved_at": [-1, 0, 1],
            "order_delivered_carrier_date": [0, 2, 6],
            "order_delivered_customer_date": [-2, 0, 5, 6, 7, 14, 40],
            "order_estimated_delivery_date": [-3, 5, 6, 14],
        }
        timestamps = {
            column: to_raw_timestamp(purchased_at + timedelta(days=choice(days)))
            for column, days in day_offsets.items()
        }
        return {
            "order_id": make_key("o", 60),
            "customer_id": make_key("c", 60),
            "order_status": choice(STATUSES),
            **timestamps,
        }

    def make_address(entity):
        return {
            f"{entity}_zip_code_prefix": choice(ZIP_PREFIXES),
            f"{entity}_city": choice(CITIES),
            f"{entity}_state": choice(STATES),
        }

    def make_order_item():
        return {
            "order_id": make_key("o", 66),
            "order_item_id": choice(["1", "01", "2", "3", None]),
            "product_id": make_key("p", 22),
            "seller_id": make_key("s", 7),
            "shipping_limit_date": to_raw_timestamp(make_timestamp()),
            "price": maybe_corrupt(choice(AMOUNTS)),
            "freight_value": maybe_corrupt(choice(AMOUNTS)),
        }

    def make_payment():
        return {
            "order_id": make_key("o", 66),
            "payment_sequential": choice(["1", "2", None]),
            "payment_type": choice(
                ["boleto", "boleto ", "voucher", "not_defined", "", None]
            ),
            "payment_installments": maybe_corrupt(
                choice(
                    ["0", "1", " 1 ", "1.0", "3.5", "10", "-2", "99999999999", "1e40"]
                )
            ),
            "payment_value": maybe_corrupt(choice(AMOUNTS)),
        }

    def make_review():
        return {
            "review_id": make_key("r", 50),
            "order_id": make_key("o", 66),
            "review_score": maybe_corrupt(
                choice(["1", "1.0", "2", "2.49", "3", "4", "4.5", "5", "0", "9"])
            ),
            "review_comment_title": choice(COMMENTS[:-1]),
            "review_comment_message": choice(COMMENTS),
            "review_creation_date": to_raw_timestamp(make_timestamp()),
            "review_answer_timestamp": to_raw_timestamp(make_timestamp()),
        }

    def make_product():
        measures = {
            field.name: maybe_corrupt(choice(["0", "2.5", "30", "1e3", "-4"]))
            for field in PRODUCTS.typed_fields
        }
        return {
            "product_id": make_key("p", 20),
            "product_category_name": choice(CATEGORIES),
            **measures,
        }

    def make_geolocation():
        lat = choice(
            [
                "-33.75",
                "-33.7500004",
                "-33.7500005",
                "5.27",
                "40",
                "-34",
                *[str(rng.uniform(-30, 0))] * 9,
            ]
        )
        lng = choice(
            [
                "-73.99",
                "-28.85",
                "-28.8499994",
                "12",
                "1e5",
                *[str(rng.uniform(-70, -35))] * 9,
            ]
        )
        return {
            **make_address("geolocation"),
            "geolocation_lat": maybe_corrupt(lat),
            "geolocation_lng": maybe_corrupt(lng),
        }

    def make_order_update():
        return {
            **make_order(),
            "order_id": choice([make_key("o", 5), make_key("o", 80)]),
            "updated_at": make_timestamp().replace(tzinfo=UTC),
        }

    translations = [
        ("cestos", "baskets"),
        (" redes", "nets "),
        ("redes", "hammocks"),
        ("bancos", None),
        (None, "x"),
    ]
    return {
        "raw_orders": make_rows(70, make_order),
        "raw_customers": make_rows(
            70,
            lambda: {
                "customer_id": make_key("c", 60),
                "customer_unique_id": make_key("u", 30),
                **make_address("customer"),
            },
        ),
        "raw_order_items": make_rows(180, make_order_item),
        "raw_order_payments": make_rows(90, make_payment),
        "raw_order_reviews": make_rows(160, make_review),
        "raw_products": make_rows(30, make_product),
        "raw_sellers": make_rows(
            10, lambda: {"seller_id": make_key("s", 6), **make_address("seller")}
        ),
        "raw_geolocation": [
            row
            for row in make_rows(90, make_geolocation)
            if row["geolocation_zip_code_prefix"] != "70000"
        ],
        "raw_category_translation": [
            {
                "_product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in translations
        ],
        "raw_order_updates": [
            {**row, "update_id": update_id}
            for update_id, row in enumerate(make_rows(150, make_order_update))
        ],
        "csv_files": EDGE_CASE_FILES,
    }
