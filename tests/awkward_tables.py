"""Edge-case rows for every table. All names, messages and chats are synthetic test data."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan, sin
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from emberwick.sources.tables import (
    FLIGHT_STATES_SCHEMA,
    INBOX_MESSAGES_SCHEMA,
    RETAIL_LINES_SCHEMA,
)
from tests.support import make_arrow_table

NOON = datetime(2024, 3, 9, 12)
EDGE_CASE_TEXTS = [
    ' a, "quoted" \\ line\nand more ',
    "carriage\r\nreturn\ralone",
    "café € – 😀 漢字",
    "#not a comment",
    "ends in a backslash\\",
    '""',
    "\t",
    "NA",
    " NA",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "3/10/2024 2:30",
    "02/29/2024 09:05",
    "2/30/2024 9:05",
    "3/7/24 9:05",
    "3/7/2024 24:00",
    "3/7/2024 9:5",
]

_RETAIL_LINES = [
    *[
        ("1", "A", text, 2, "1/1/2024 23:00", Decimal("1.10"), 1, "Norland")
        for text in EDGE_CASE_TEXTS
    ],
    *[
        ("2", None, "timed", 1, time, Decimal("0.05"), 2, None)
        for time in [*EDGE_CASE_TIMESTAMPS, " 3/7/2024 9:05", None]
    ],
    (
        "3",
        "B",
        "anonymous and latest",
        3,
        "12/31/2024 1:00",
        Decimal("4.00"),
        None,
        "norland ",
    ),
    (
        "3",
        "B",
        "same invoice, known",
        3,
        "11/30/2024 1:00",
        Decimal("4.00"),
        1,
        "Österland",
    ),
    ("4", "C", "returned in full", 3, "5/5/2024 10:00", Decimal("0.10"), 3, "Norland"),
    (
        "C4",
        "C",
        "returned in full",
        -1,
        "5/6/2024 10:00",
        Decimal("0.30"),
        3,
        "Norland",
    ),
    (
        "c5",
        "C",
        "no return",
        2_000_000_000,
        "5/6/2024 10:00",
        Decimal("99999999.99"),
        4,
        "Norland",
    ),
    ("A6", "D", "never dated", 1, "unknown", Decimal("7.00"), 5, ""),
    ("7", "E", "free", 1, "6/1/2024 0:00", Decimal("0.00"), 6, "Sudland"),
    *[("8", None, None, None, None, None, None, None)] * 3,
]

_PRODUCTS = [
    (1, "lamp", 10, Decimal("2.50"), True),
    (2, "lamp", 30, None, True),
    (3, '{topic} $1 "\\n"', 5, Decimal("1.00"), True),
    (4, "retired", 99, Decimal("1.00"), False),
    (5, "", None, Decimal("1.00"), None),
]

_INVENTORY = [
    *[
        (1, warehouse, f"W{warehouse % 2}", quantity)
        for warehouse, quantity in enumerate([10, 0, 0, None])
    ],
    *[(2, 1, "W1", 10), (2, 2, "W0", -3)] * 2,
    *[(4, 1, "W1", 2_000_000_000), (4, 2, "W0", -2_000_000_000), (5, 1, "W1", None)],
    *[(99, 1, "W1", 50), (99, 2, "W0", 0)],
]

_TIERS = ["Bronze", "Silver", "Gold", "Platinum", "gold", " Gold", None]
_SHOP_CUSTOMERS = [
    (
        i,
        ["Émil", "emil", "😀", "ﬀ", None][i % 5],
        "Tarn",
        _TIERS[i % 7],
        [date(2023, 12, 31), date(2024, 2, 1), None][i % 3],
        [
            Decimal("499.99"),
            Decimal("500.00"),
            Decimal("-1.00"),
            Decimal("5000.00"),
            None,
        ][i % 5],
        {3: nan, 4: inf, 5: None}.get(i, 10.0 * i),
        i % 4,
        i % 3,
        1.0 + i % 5,
        ["DSL", "dsl", None][i % 3],
        ["Monthly", "Yearly", "Monthly", None][i % 4],
        "price" if i == 2 else None,
        [0.0, 0.5, 0.5, 1.0, 0.25, nan, 1.5, None][i % 8],
        ["Yes", "No", "No", "Yes", "No", "yes", None][i % 7],
    )
    for i in range(1, 41)
]

_SHOP_ORDERS = [
    (1, 3, datetime(2023, 12, 31, 23, 59), "Delivered", ["A", "A", "B"]),
    (2, 3, datetime(2024, 1, 1), "cancelled", ["B", None]),
    (3, 1, datetime(2024, 1, 15), "Shipped", []),
    (4, 1, datetime(2024, 5, 15), "Shipped", None),
    (5, 5, datetime(2024, 6, 1), "Cancelled", ["C"]),
    (6, 5, None, "Pending", ["D"]),
    (7, None, NOON, "Pending", ["a"]),
    (8, 777, NOON, None, ["A"]),
    (9, 777, datetime(2024, 5, 2), "Returned", ["A"]),
]

_ORDER_ITEMS = [
    *[(1, 1, Decimal("0.10"), Decimal("45.00"))] * 2,
    (1, 2, None, Decimal("10.00")),
    (1, None, Decimal("-0.10"), Decimal("-5.00")),
    *[(2, product, Decimal("0.00"), Decimal("1.01")) for product in (2, 4, 99)],
    (5, 1, Decimal("0.50"), None),
    (404, 2, None, Decimal("3.00")),
]

_CREDIT_ACCOUNTS = [
    (
        i,
        {1: nan, 2: None}.get(i, 1000.0 * (i % 7)),
        None if i == 3 else 1 + i % 2,
        i % 7,
        i % 4,
        20 + i % 31,
        *[(i * month) % 3 - 1 for month in range(1, 7)],
        *[
            inf if i == 4 else 100 * sin(i),
            1e9 + 90 * sin(i + 0.1),
            0.1,
            -0.0,
            i % 2,
            -i,
        ],
        *[float(i * month % 11) for month in range(1, 6)],
        2.0 * i,
        [0, 1, 0, 1, 1, 0, 0, 2, None][i % 9],
        {5: nan, 6: 0.0, 7: -1.0, 8: None}.get(i, 1000.0 * (1 + i % 5)),
        [0.0, -0.0, 2000.0, 4000.0][i % 4],
        None if i == 9 else 560 + 3 * i,
        ["Yes", "No", "No", "Yes", "YES", None][i % 6],
    )
    for i in range(-3, 45)
]

_PATIENT_STAYS = 2 * [
    (
        f"P{i}",
        30 + i,
        nan if i == 1 else 25.0,
        0,
        i % 4,
        i,
        3.0,
        ["Yes", "No", None][i % 3],
    )
    for i in range(12)
]


def _make_series_rows(series_id: int, kind: str, values: list) -> list[tuple]:
    rows = []
    for hour, value in enumerate(values):
        vitals = [70.0 + hour, 120.0, 97.0, 16.0] if kind == "icu" else [None] * 4
        channels = [None, value] if kind == "power" else [value, None]
        rows.append(
            (
                series_id,
                kind,
                NOON + timedelta(hours=hour * hour),
                NOON,
                *vitals,
                *channels,
            )
        )
    return rows + rows[2:4]


_SINE_WAVE = [37 + sin(step) for step in range(30)]
_SENSOR_READINGS = [
    row
    for offset, kind in enumerate(["icu", "machine", "power"])
    for i, values in enumerate(
        [
            [*_SINE_WAVE[:9], nan, None, inf, *_SINE_WAVE[9:]],
            [36.6] * 19,
            _SINE_WAVE[:6],
            _SINE_WAVE[:2],
        ]
    )
    for row in _make_series_rows(10 * offset + i, kind, values)
]

_FLIGHT_STATES = [
    (
        NOON + timedelta(minutes=minute),
        address,
        "AB12    ",
        None,
        1.0,
        nan,
        None,
        False,
        velocity,
    )
    for minute, address, velocity in [
        (9, "abc123", nan),
        (0, "ABC123", 250.0),
        (9, None, 9e9),
        (0, "", None),
    ]
    * 2
]

_RNG = np.random.default_rng(0)
_LABELLED_IMAGES = [
    (1, "tiles", "River", 2, 3, 3, _RNG.bytes(18)),
    (2, "tiles", "Forest", 1, 1, 3, b"\x00\x7f\xff"),
    (3, "tiles", "Forest", 300, 230, 3, _RNG.bytes(207_000)),
    (-4, "tiles", "_a/b=c %2F+é*:", 1, 2, 3, _RNG.bytes(6)),
    (5, "tiles", "River", 2, 2, 3, b"short"),
    (6, "tiles", "River", -1, -1, 3, b"abc"),
    (7, "tiles", "Industrial", 2, 2, 3, None),
    (8, "digits", "..", 28, 28, 1, _RNG.bytes(784)),
    (9, "digits", None, 28, 28, 1, bytes(784)),
    (10, "digits", "", 28, 28, 1, bytes(784)),
    (11, "", "unsorted", 1, 1, 1, b"\x80"),
]

_MESSAGE_BODIES = [
    "Great, GREAT and awful! NASA Ada Lovelace-Byron met IBM HP Élan Zoë Xi.",
    "\xa0Subject: first \n second: last\u3000",
    "useless² great_deal İstanbul ΟΔΟΣ",
    " no break here\t",
    "",
    None,
]
_INSTALL_FORMS = [
    (" a@example.org ", "2024-03-16"),
    ("b@example.org", "2024-03-17"),
    ("{preferred_install_date}", "1999-12-31"),
    (" \t\xa0", "2024-03-10"),
    (None, "2024-03-10"),
    *[
        ("c@example.org", day)
        for day in ("2024-3-10", "2024-02-30", "2024-03-10 ", "2024-03-10\n", None)
    ],
]
_INBOX_MESSAGES = 2 * [
    *[
        (i, NOON, "email", None, None, body, [1, 0, None][i % 3], None)
        for i, body in enumerate(_MESSAGE_BODIES)
    ],
    *[
        (i, NOON, "complaint", None, None, body, None, [0, 2, None][i % 3])
        for i, body in enumerate(_MESSAGE_BODIES, 10)
    ],
    *[
        (i, NOON, "install_form", address, day, None, None, None)
        for i, (address, day) in enumerate(_INSTALL_FORMS, 20)
    ],
]

_TEXTS = [
    "Ab ab AB a é1 x_y 漢字 𝒜𝒜 ﬀﬀ\n\n  second line \r\n"
    + "😀" * 799
    + "\nz\n"
    + "long " * 200,
    "Ab second",
    "Ab second",
    " \n\t",
    None,
]

_VECTORS = _RNG.normal(size=(9, 64)).astype(np.float32).tolist()
_EMBEDDINGS = [
    *_VECTORS,
    _VECTORS[0],
    [0.0] * 64,
    [1.0] * 63,
    [1.0] * 63 + [None],
    [1.0] * 63 + [nan],
    [],
    None,
]

_CONVERSATIONS = [
    *[(1, 2, "user", text) for text in EDGE_CASE_TEXTS],
    *[
        (1, 7, "system", "a\N{LINE SEPARATOR}b\x85"),
        (1, None, "assistant", "unnumbered"),
        (1, 0, None, "no role"),
    ]
    * 2,
    (2, None, None, None),
    (-50, 0, "user", "hello"),
]

_MONTHLY_COLUMN_TYPES = [("pay_", "int"), ("bill_amt", "double"), ("pay_amt", "double")]
TABLES = {
    "retail_lines": (RETAIL_LINES_SCHEMA, _RETAIL_LINES),
    "products": (
        "product_id bigint, product_name string, reorder_level int, cost_price decimal(10,2), is_active boolean",
        _PRODUCTS,
    ),
    "inventory": (
        "product_id bigint, warehouse_id bigint, warehouse_name string, quantity int",
        _INVENTORY,
    ),
    "shop_customers": (
        "customer_id bigint, first_name string, last_name string, loyalty_tier string, registration_date date, "
        "total_spent decimal(12,2), monthly_spend double, visits_per_month int, discount_usage int, "
        "satisfaction_score double, internet_service string, contract_type string, churn_reason string, "
        "churn_probability double, churn string",
        _SHOP_CUSTOMERS,
    ),
    "shop_orders": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, order_status string, "
        "shipped_from array<string>",
        _SHOP_ORDERS,
    ),
    "order_items": (
        "order_id bigint, product_id bigint, discount decimal(4,2), subtotal decimal(12,2)",
        _ORDER_ITEMS,
    ),
    "credit_accounts": (
        "account_id bigint, limit_bal double, sex int, education int, marriage int, age int, "
        + "".join(
            f"{prefix}{month} {dtype}, "
            for prefix, dtype in _MONTHLY_COLUMN_TYPES
            for month in range(1, 7)
        )
        + "target int, monthly_income double, loan_amount double, credit_score int, loan_approved string",
        _CREDIT_ACCOUNTS,
    ),
    "patient_stays": (
        "patient_id string, age int, bmi double, blood_pressure int, days_hospitalized int, num_lab_tests int, "
        "satisfaction_score double, readmitted string",
        _PATIENT_STAYS,
    ),
    "sensor_readings": (
        "series_id bigint, kind string, measured_at timestamp_ntz, received_at timestamp_ntz, heart_rate double, "
        "systolic_bp double, oxygen double, resp_rate double, temperature double, demand_mw double",
        _SENSOR_READINGS,
    ),
    "flight_states": (FLIGHT_STATES_SCHEMA, _FLIGHT_STATES),
    "labelled_images": (
        "image_id bigint, image_set string, class_name string, height int, width int, channels int, pixels binary",
        _LABELLED_IMAGES,
    ),
    "inbox_messages": (INBOX_MESSAGES_SCHEMA, _INBOX_MESSAGES),
    "documents": ("doc_id bigint, text string", list(enumerate(_TEXTS, -1))),
    "benchmark": (
        "item_id bigint, text string",
        [(7, "Is it the second {context}?"), (3, "?"), (9, "long ab")],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        list(enumerate(_EMBEDDINGS)),
    ),
    "conversations": (
        "conv_id bigint, turn bigint, role string, text string",
        _CONVERSATIONS,
    ),
}


def write_tables(data_dir: Path, rows_each: int | None = None) -> str:
    """Write every table as Parquet, optionally limited to its first ``rows_each`` rows."""
    for name, (schema, rows) in TABLES.items():
        pq.write_table(
            make_arrow_table(rows[:rows_each], schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
