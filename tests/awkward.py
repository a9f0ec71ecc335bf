"""Generate a small edge-case dataset with key collisions, timestamp ties, nulls, duplicates and boundary values.

All data is synthetic, including the corrupted text.
"""

import random
from datetime import date, datetime, timedelta

from tallyhouse.feeds import ACCOUNTS, CASH, CUSTOMERS, PRICES, SECURITIES, TRADES
from tests.builders import format_csv_line, record, write_data

# The second timestamp falls in New York's daylight saving gap.
_BASE_TIMESTAMPS = [
    datetime(2023, 12, 30, 23, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 31),
    datetime(2024, 6, 24, 12),
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 1, 30, 31, 24 * 60, 24 * 60 + 1, 168 * 60, 168 * 60 + 1)
]
_EVENT_TIMESTAMPS = [
    base + offset for base in _BASE_TIMESTAMPS for offset in _TIME_OFFSETS
]
_LOAD_TIMESTAMPS = [
    base + timedelta(days=days) for base in _BASE_TIMESTAMPS for days in (0, 1, 7)
]
_CURRENCIES = ["USD"] * 12 + [" eur "] * 4 + ["USD\t"]


def _make_ids(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


_ACCOUNT_IDS = ["A0"] * 10 + _make_ids("A", 12) + ["a1", " "]
_SECURITY_IDS = ["S0"] * 4 + _make_ids("S", 8)
_FIELD_CHOICES = {
    CUSTOMERS: {
        "customer_id": _make_ids("C", 25),
        "customer_type": ["INDIVIDUAL", "ORGANIZATION", "individual"],
        "organization_name": ['Test, "Quoted"\nFund', "Ünï Test"],
        "email": [f" User{i}@Example.com" for i in range(150)] + ["broken\n"] * 9,
        "phone_number": [f"+1 202-555-{i:03d}0" for i in range(150)] + ["12"] * 9,
        "tax_identifier": [f"900-00-{i:04d}" for i in range(90)],
        "risk_profile": ["low", "HIGH", "?"],
    },
    ACCOUNTS: {
        "account_id": _make_ids("A", 16),
        "customer_id": _make_ids("C", 6) + ["C99"],
        "account_number": _make_ids("N", 40) + [" "],
        "account_status": ["ACTIVE", "active ", "CLOSED", "?"],
        "closed_date": [None] * 12 + [date(2020, 1, 1), date(2019, 1, 1)],
        "advisor_code": _make_ids("ADV", 6) + [" "],
    },
    SECURITIES: {
        "security_id": _make_ids("S", 7),
        "isin_code": [f"xs{i:09d}" for i in range(30)] + ["XS0123456789"],
        "security_type": ["BOND", " bond", "ETF"],
        "asset_class": ["EQUITY", "fixed income", "?"],
        "exchange_code": ["XA", "XB "],
        "face_value": [100, "0.3333"],
        "coupon_rate": [0, "4.125", "7.5", -1],
        "maturity_date": [date(2024, 6, 25), date(2025, 7, 1), date(2054, 1, 1)],
    },
    TRADES: {
        "trade_id": _make_ids("T", 500),
        "account_id": _ACCOUNT_IDS,
        "security_id": _SECURITY_IDS,
        "trade_date": _EVENT_TIMESTAMPS,
        "settlement_date": [
            date(2024, 3, 10),
            date(2024, 6, 30),
            date(2024, 7, 2),
            date(2024, 7, 3),
        ],
        "trade_type": ["BUY", "sell "] * 8 + ["HOLD"],
        "quantity": [1, 1, 3, 6, 10, "0.0001", "2.5", 0],
        "trade_price": ["49.5", "0.000001", "105", "95", "105.000001", "33.333333"],
        "brokerage_rate": ["0.000001", "0.0025", "-0.001"],
        "exchange_fee": [0, "1.5", "-0.2"],
        "trade_currency": _CURRENCIES,
        "trade_status": ["COMPLETED"] * 9 + ["pending", "FAILED", "?"],
    },
    CASH: {
        "cash_transaction_id": _make_ids("M", 600),
        "account_id": ["A0"] * 30 + _ACCOUNT_IDS,
        "transaction_date": _EVENT_TIMESTAMPS,
        "transaction_type": ["DEPOSIT", "withdrawal"] * 4 + ["INTEREST", "FEE"],
        "amount": [
            4500,
            "4499.9999",
            5000,
            "4999.9999",
            9000,
            "9999.9999",
            10000,
            "10000.0001",
            0,
        ],
        "currency": _CURRENCIES,
        "reference_number": _make_ids("R", 900) + [" "] * 9,
        "transaction_status": ["SUCCESS"] * 8 + ["FAILED"],
    },
    PRICES: {
        "price_id": _make_ids("P", 900),
        "security_id": _make_ids("S", 6),
        "price_date": [
            base.date() + timedelta(days=days)
            for base in _BASE_TIMESTAMPS
            for days in range(-12, 4)
        ],
        "high_price": [100] * 15 + [1],
        "low_price": [100, 50],
        "adjusted_close_price": [100, 110, 121, 90, 99, "0.000005"],
        "price_currency": _CURRENCIES,
        "fx_rate_to_base": [1, "1.1", "0.00666667"],
    },
}
_ROW_COUNTS = {
    CUSTOMERS: 90,
    ACCOUNTS: 120,
    SECURITIES: 60,
    TRADES: 800,
    CASH: 600,
    PRICES: 600,
}


def _random_record(rng, feed):
    choices = _FIELD_CHOICES[feed] | {
        "created_at": _EVENT_TIMESTAMPS[:2],
        "updated_at": _EVENT_TIMESTAMPS[8:12],
    }
    row = record(
        feed, **{name: rng.choice(options) for name, options in choices.items()}
    )
    return {
        name: None if rng.random() < 0.025 else value for name, value in row.items()
    }


def _history(rng, feed):
    rows = []
    for i in range(_ROW_COUNTS[feed]):
        loaded_at = rng.choice(_LOAD_TIMESTAMPS)
        file_name = f"{loaded_at:%Y%m%d}_{rng.randrange(2)}.csv"
        lineage = {
            "source_file_name": file_name,
            "file_row_number": i + 1,
            "load_timestamp": loaded_at,
        }
        rows.append(_random_record(rng, feed) | lineage)
    return rows + rng.sample(rows, 10)


def _generate_landing_records(rng):
    file_names = [
        "a.csv",
        "again/a.csv",
        "_b [1]+%20.csv",
        "c.csv.gz",
        "20240531_0.csv",
        "d:é.csv",
        "header.csv",
    ]
    for feed in _ROW_COUNTS:
        for file_name in file_names:
            landed_at = rng.choice(_LOAD_TIMESTAMPS[3:7]) + timedelta(
                seconds=rng.randrange(2)
            )
            lines = [" ", format_csv_line(feed.fields)]
            for _ in range(0 if file_name == "header.csv" else _ROW_COUNTS[feed] // 5):
                fields = list(_random_record(rng, feed).values())
                if rng.random() < 0.1:
                    fields[rng.randrange(len(fields))] = rng.choice(
                        ["2/30/2024", "1,000", "1e3", "NULL", "9" * 15]
                    )
                lines += [
                    format_csv_line(
                        rng.choice([fields] * 12 + [fields[:-2], [*fields, "extra"]])
                    )
                ] + [""] * (rng.random() < 0.05)
            for i, line in enumerate(lines):
                modified_at = landed_at - timedelta(days=i % 2)
                path = f"{feed.folder}/{file_name}"
                yield {
                    "relative_path": path,
                    "record_no": i * 10**12 - 5,
                    "last_modified": modified_at,
                    "record_text": line,
                }
    yield {
        "relative_path": "trades/x.csv",
        "record_no": 0,
        "last_modified": _LOAD_TIMESTAMPS[3],
        "record_text": "x",
    }


def _generate_job_events(rng):
    events = {}
    for _ in range(300):
        job_index = rng.randrange(90)
        event_time = _EVENT_TIMESTAMPS[job_index % 16] + timedelta(
            seconds=rng.choice([0, 0.25, 300, 300.000001, 3600])
        )
        status = rng.choice(
            ["RUNNING", "STARTED", "success", "SUCCESS", "SUCCESS", "FAILED"]
        )
        events[job_index, event_time, status] = {
            "job_id": f"JOB_{job_index}",
            "job_name": rng.choice(["load_a", "load_b"]),
            "layer_name": "BRONZE",
            "source_object": rng.choice(["Trades/", "Accounts/", "Customers"]),
            "target_object": f"bronze.t{job_index % 30}",
            "event_time": event_time,
            "job_status": status,
            "rows_processed": rng.choice([None, 5]),
        }
    return [*events.values(), *list(events.values())[:20]]


def write_edge_case_data(data_dir, seed=1):
    rng = random.Random(seed)
    return write_data(
        data_dir,
        {feed: _history(rng, feed) for feed in _ROW_COUNTS},
        list(_generate_landing_records(rng)),
        _generate_job_events(rng),
    )
