"""Generate a small export of edge cases and malformed data.

All data is synthetic, including the corrupted messages. Values are drawn from small pools so that
ids, timestamps and amounts collide. Keys are skewed, with one user and one id holding a third of
the rows. Timestamps straddle midnight and fall on window boundaries, and arrival times are out of
order.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from paysieve.sources import datasets

MIDNIGHT = datetime(2025, 11, 2, tzinfo=UTC)
MIDNIGHT_MS = int(MIDNIGHT.timestamp()) * 1000
NAN, INFINITY = float("nan"), float("inf")

_EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "a ",
    "A",
    "～",
    "😀",
    "😀" * 255,
    "x" * 256,
    "it's",
    'q"\\\n',
    "7",
]
_EDGE_CASE_AMOUNTS = [
    *[
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -0.0,
        -5.005,
        0.004,
        10.125,
        1.005,
        100.0,
        100.01,
    ],
    *[
        30000.0,
        30000.004,
        19999999.99,
        2.82879384806159e17,
        9.99e17,
        1e18,
        -1e18,
        1e300,
    ],
]
_EDGE_CASE_USER_IDS = [None, -(2**31), 2**31 - 1]
_EDGE_CASE_DATETIMES = [None, datetime(1969, 12, 31, 23, 59, 59, 0, UTC)]
_AMOUNTS = [50.0, 9000.0, 15000.0, 15000.0, 29999.99, 31000.0, 45000.5, 400000.0]
_EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -1500,
    1999,
    2**63 - 1,
    -(2**63),
    253402300799999,
    253402300800000,
]
_EDGE_CASE_TIMESTAMPS += [
    253370764799999,
    253370764800000,
    -62135596800000,
    -12219724800000,
    1730613600000,
]
_CURRENCIES = ["VND"] * 12 + [
    "USD",
    "USD",
    "vnd",
    "VND ",
    "",
    "₫" * 10,
    "ELEVEN_LONG",
    None,
]
_LOCATIONS = ["Huế", "Huế", " HUẾ ", "Hue", "Vinh", "Vinh", "", "  ", "\tVinh", None]
_LOCATIONS += ["🏙" * 255, "y" * 256, 'a"b\\c\r\n ']


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def offset_ms(self) -> int:
        return self.randrange(-180, 180) * 10_000 + self.choice([0, 0, 0, 1, -1, 4321])

    def moment(self, near_ms: int | None = None) -> datetime:
        offset = self.offset_ms() if near_ms is None else near_ms - MIDNIGHT_MS
        delay = self.choice([0, 0, 1, 5, 60, 61, 600, -60, -61])
        micros = self.choice([0, 0, 0, 1, -1, 500])
        return MIDNIGHT + timedelta(
            seconds=delay, milliseconds=offset, microseconds=micros
        )

    def payment_id(self, pool_size: int) -> str | None:
        regular_id = self.mostly(f"id{self.randrange(pool_size)}", ["hot"], 0.3)
        return self.mostly(regular_id, [*_EDGE_CASE_IDS, None])

    def payment(self) -> tuple[dict, datetime]:
        timestamp_ms = MIDNIGHT_MS + self.offset_ms()
        fields = {
            "transaction_id": self.payment_id(1500),
            "user_id": self.mostly(
                self.choice([1, 1, 1, *range(2, 9)]), _EDGE_CASE_USER_IDS
            ),
            "amount": self.mostly(self.choice(_AMOUNTS), _EDGE_CASE_AMOUNTS, 0.2),
            "currency": self.choice(_CURRENCIES),
            "timestamp": self.mostly(timestamp_ms, [*_EDGE_CASE_TIMESTAMPS, None]),
            "location": self.choice(_LOCATIONS),
            "merchant_id": self.mostly(
                self.choice([1, 1, 2, 3]), [None, -7, 2**31 - 1]
            ),
        }
        return fields, self.moment(timestamp_ms)


def _generate_payments_with_resends(
    rng: _RandomDataGenerator, count: int
) -> list[tuple[dict, datetime]]:
    payments = [rng.payment()]
    while len(payments) < count:
        payments.append(rng.mostly(rng.payment(), payments[-3:]))
    return payments


def _encode_message(rng: _RandomDataGenerator, fields: dict) -> bytes | None:
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    members = text[1:-1]
    edge_case_payloads = [
        *[
            "",
            " ",
            "null",
            "7",
            "busy, try again",
            "{}",
            f"[{text}]",
            text[:-1],
            text[:40],
        ],
        *[f" \n{text} and more", text + text, '{"currency": "XTS", ' + members + "}"],
        *[f'{{{members}, "{name}": {value}}}' for name, value in _MISTYPED_FIELDS],
        "{'transaction_id': 'quoted', 'user_id': 3, 'amount': 'NaN', 'Timestamp': 5}",
    ]
    value = rng.mostly(text, edge_case_payloads, 0.25).encode()
    return rng.mostly(
        value, [None, b"\x8f\xff", value.replace(b"Vinh", b"V\xffnh")], 0.05
    )


_MISTYPED_FIELDS = [
    *[
        ("user_id", '"3"'),
        ("user_id", "3.0"),
        ("user_id", "3000000000"),
        ("amount", '"40000"'),
    ],
    *[("timestamp", "1.7e12"), ("merchant_id", "true"), ("transaction_id", "7")],
    *[
        ("location", '{"zone":2}'),
        ("amount", "[1]"),
        ("extra", '{"amount":1,"amount":2}'),
    ],
]


def _generate_history_rows(rng: _RandomDataGenerator, count: int) -> list[dict]:
    """Generate payments that have distinct ids and fit the history schema."""
    rows = []
    for i, transaction_id in enumerate(
        [*_EDGE_CASE_IDS, *[f"id{n}" for n in range(count)]]
    ):
        fields, written_at = rng.payment()
        amount = fields["amount"]
        timestamp_ms = fields["timestamp"] or 0
        event_time = written_at.replace(microsecond=0) - timedelta(
            seconds=rng.choice([0, 2, 60, -900])
        )
        if i % 20 == 0:
            event_time -= timedelta(days=rng.randrange(5, 14))
        rows.append(
            fields
            | {
                "transaction_id": transaction_id,
                "user_id": fields["user_id"] or 1,
                "amount": round(
                    Decimal(repr(amount if amount and abs(amount) < 1e18 else 0)), 2
                ),
                "currency": fields["currency"] or "",
                "timestamp": timestamp_ms,
                "datetime": rng.mostly(event_time, _EDGE_CASE_DATETIMES),
                "is_suspicious_rule": rng.choice([True, True, False, None]),
                "created_at": rng.mostly(written_at, [None]),
                "indexed_at": rng.mostly(
                    written_at, [written_at - timedelta(hours=30)], 0.02
                ),
            }
        )
    return rows


def _generate_cash_out(row: dict) -> list[dict]:
    """Generate a burst of payments to a new merchant in an otherwise low-traffic hour."""
    overrides = {"merchant_id": 77, "datetime": MIDNIGHT + timedelta(hours=5)}
    return [row | overrides | {"transaction_id": f"cash{i}"} for i in range(6)]


def _make_index_document(rng: _RandomDataGenerator, row: dict) -> dict:
    mismatches = [
        {"user_id": None},
        {"user_id": 2**40},
        {"amount": NAN},
        {"location": "elsewhere"},
    ]
    document = row | {"amount": float(row["amount"]), "at_timestamp": row["datetime"]}
    return document | rng.mostly({}, mismatches)


def _generate_tables() -> dict[datasets.Dataset, list[dict]]:
    rng = _RandomDataGenerator(11)
    history_rows = _generate_history_rows(rng, 700)
    attempts = [
        {
            "attempt_id": i,
            "sent_at": rng.moment(),
            "transaction_id": rng.payment_id(250),
            "status_code": rng.choice([200, 204, 299, 300, 199, 500, 500, None, None]),
            "error_text": rng.choice([None, "timed out"]),
        }
        for i in range(400)
    ]
    return {
        datasets.MESSAGES: [
            {
                "msg_offset": 3 * i - 50,
                "broker_time": arrived_at,
                "value": _encode_message(rng, fields),
            }
            for i, (fields, arrived_at) in enumerate(
                _generate_payments_with_resends(rng, 700)
            )
            if not 5 <= arrived_at.minute % 20 < 8
        ],
        datasets.RECORDS: [
            fields | {"arrival_no": 2**60 + 7 * i, "received_at": arrived_at}
            for i, (fields, arrived_at) in enumerate(
                _generate_payments_with_resends(rng, 1200)
            )
        ],
        datasets.HISTORY: history_rows[:560] + _generate_cash_out(history_rows[-1]),
        datasets.INDEX: [
            _make_index_document(rng, row)
            for row in history_rows[:20] + history_rows[100:]
        ],
        datasets.DELIVERIES: attempts + attempts[:40],
        datasets.REVIEWS: [
            {
                "review_id": i,
                "transaction_id": rng.payment_id(150),
                "reviewed_at": MIDNIGHT + timedelta(minutes=rng.randrange(3)),
                "is_fraud": rng.choice([True, False, False, False, None]),
            }
            for i in range(250)
        ],
        datasets.THRESHOLD_SETTINGS: [
            {
                "setting_id": i,
                "currency": rng.choice(["VND", "VND", "USD", "CHF", None]),
                "valid_from": MIDNIGHT + timedelta(minutes=10 * rng.randrange(-2, 3)),
                "threshold": rng.choice([50.0, 15000.0, 40000.0, INFINITY, NAN, None]),
            }
            for i in range(24)
        ],
    }


def write_export(folder: Path, tables: dict[datasets.Dataset, list[dict]]) -> str:
    """Write a Parquet export with shuffled rows. Datasets not in ``tables`` are written empty."""
    for dataset in datasets.ALL:
        rows = list(tables.get(dataset, []))
        random.Random(0).shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(dataset.schema))
        pq.write_table(table, dataset.path(str(folder)))
    return str(folder)


def write_edge_case_export(folder: Path) -> str:
    return write_export(folder, _generate_tables())
