"""Small synthetic input tables covering ties, nulls, boundary values and malformed strings.

Values have low cardinality, so key collisions and version ties are far more common than in real data.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schema import LINE_COLUMNS, STATUSES

# 2024-03-10 02:30 falls in the DST gap in New York, the time zone of the test session.
TIMES_OF_DAY = (
    time(0),
    time(2, 30),
    time(12),
    time(12, 0, 0, 250000),
    time(23, 59, 59, 999999),
)
ORDER_DAYS = tuple(
    date(2024, 2, 12) + timedelta(days)
    for days in (0, 1, 14, 17, 18, 27, 28, 33, 35, 42, 47)
)
COUNTRIES = ("US", "US", "DE", "us", "", "NA", "Ｅ", "\U0001f600", 'a,"b"\r\nc\\', None)
CURRENCIES = ("USD", "USD", "USD", "EUR", "usd", "", "\U0001f4b6" * 3, "A  ", None)
WEIGHTED_STATUSES = ("completed",) * 6 + (
    "pending",
    "pending",
    "cancelled",
    "Completed",
    "",
    None,
)

# Deliberately invalid values: those that are filtered out, and those that violate the data contract.
FILTERED_FIELDS = {
    "status": ("Completed", " pending", "", None, "completed" * 3),
    "quantity": (
        "0",
        "-1",
        "-1.5",
        "1e3",
        "3\n",
        "\t3",
        "3.",
        "٣",
        "NaN",
        "1" * 20,
        None,
    ),
    "unit_price": ("-0.0", ".5", "12,50", "Infinity", "1." + "0" * 19, " ", ""),
    "order_ts": (
        "2024-02-30",
        "2024",
        "2024-04-01Z",
        "2024-04-01 10:00",
        "31.03.2024 10:00:00",
        "1710037800",
    ),
    "updated_at": (
        *(
            "2024-04-01 24:00:00",
            "2024-04-01 10:00:60",
            "2024-04-01 10:00:00.1234567",
            "0000-01-01",
        ),
        *(
            "2024-04-01\r",
            " 03/10/2024 02:30 ",
            "02/30/2024 10:00",
            "2024-4-1",
            "  ",
            None,
        ),
    ),
}
MALFORMED_FIELDS = {
    "order_id": (None, "1.5", "9223372036854775808", "-9223372036854775809", "W-1"),
    "order_line_id": ("", "1.000000000000000001"),
    "customer_id": ("guest",),
    "quantity": ("2147483648", "0.5"),
    "unit_price": ("9999999999.995",),
    "currency": ("USDX", ""),
    "country": ("x" * 65, None),
}


def write_tables(
    output_dir: Path, schema_dir: Path, tables: dict[str, list[dict]]
) -> str:
    """Write each input table to ``output_dir`` with its schema from ``schema_dir``; omitted tables are empty."""
    for path in schema_dir.glob("*.parquet"):
        pq.write_table(
            pa.Table.from_pylist(tables.get(path.stem, []), pq.read_schema(path)),
            output_dir / path.name,
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables."""
    rng = random.Random(seed)
    load_dates = [date(2024, 4, day) for day in (2, 6, 7, 8, 9, 12)]
    feed = [
        {
            **_random_feed_record(rng, may_be_unfit=load_date.day in (6, 9)),
            "load_date": load_date,
        }
        for load_date in rng.choices(load_dates, k=600)
    ]
    feed += rng.choices(feed, k=60)
    contents = [_random_csv_file(rng) for _ in range(30)] + [
        "",
        "\n",
        "\ufeff",
        "order_id\n1",
    ]
    contents += rng.choices(contents, k=12)
    return {
        "raw_orders": _with_duplicates(
            rng, [_random_stored_line(rng) for _ in range(500)]
        ),
        "order_feed": [
            {**record, "record_id": record_id}
            for record, record_id in zip(feed, rng.sample(range(-500, 500), len(feed)))
        ],
        "order_files": [
            {
                "file_id": file_id,
                "file_name": "../a.csv",
                "load_date": rng.choice(load_dates),
                "content": text,
            }
            for file_id, text in enumerate(contents, start=-3)
        ],
        "customer_versions": _with_duplicates(
            rng, [_random_customer_version(rng) for _ in range(150)]
        ),
        "inherited_fact": [
            {
                "sales_date": rng.choice((*ORDER_DAYS[:5], date(2024, 2, 28), None)),
                "orders": rng.choice((3, 0, -1, None)),
                "units_sold": rng.choice((7, -2, None)),
                "gross_revenue": rng.choice((Decimal("9.99"), Decimal("-0.01"), None)),
            }
            for _ in range(12)
        ],
        "load_runs": [
            {
                "run_date": ORDER_DAYS[0] + timedelta(days),
                "full_refresh": rng.choice((None,) * 6 + (False,) * 6 + (True,)),
                "lookback_days": rng.choice((None, None, -3, 0, 1, 7)),
            }
            for days in rng.sample(range(-3, 58), 20)
        ],
        "exchange_rates": [
            {
                "currency": rng.choice(("EUR", "EUR", *CURRENCIES)),
                "valid_from": rng.choice((_random_timestamp(rng),) * 9 + (None,)),
                "rate": rng.choice(
                    (
                        *map(
                            Decimal,
                            (
                                "1.005",
                                "0.12345678",
                                "0.5",
                                "999999.99999999",
                                "0",
                                "-1",
                            ),
                        ),
                        None,
                    )
                ),
                "updated_at": rng.choice(
                    (datetime(2024, 3, 1), datetime(2024, 4, 9), None)
                ),
            }
            for _ in range(150)
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime.combine(rng.choice(ORDER_DAYS), rng.choice(TIMES_OF_DAY))


def _random_stored_line(rng: random.Random) -> dict:
    order_ts = datetime.combine(rng.choice(ORDER_DAYS), rng.choice(TIMES_OF_DAY[1::3]))
    line = {
        "order_id": rng.choice((-1, 1, 2, 3, rng.randint(4, 90))),
        "order_line_id": rng.randint(1, 2),
        "order_ts": order_ts,
        "customer_id": rng.choice((1, 1, rng.randint(2, 30))),
        "product_id": rng.choice((-7, 9, 10, 11, 2**62)),
        "quantity": rng.randint(-1, 5),
        "unit_price": Decimal(
            rng.choice(("-1", "0", "1.99", "2", "10", "10", "10", "50", "50.01"))
        ),
        "currency": rng.choice(CURRENCIES),
        "country": rng.choice(COUNTRIES),
        "status": rng.choice(WEIGHTED_STATUSES),
        "updated_at": rng.choice((order_ts, _random_timestamp(rng))),
    }
    line_with_nulls = {
        name: None if rng.random() < 0.05 else value for name, value in line.items()
    }
    load_date = order_ts.date() + timedelta(rng.choice((-4, 1, 1, 1, 2, 3, 9)))
    return {**line_with_nulls, "load_date": min(load_date, date(2024, 4, 1))}


def _random_customer_version(rng: random.Random) -> dict:
    start = _random_timestamp(rng)
    return {
        "customer_id": rng.choice(
            (1, 1, 2, 3, None, rng.randint(4, 40), rng.randint(4, 40))
        ),
        "country": rng.choice(("US", "US", "US", "Ｅ", "\U0001f600", None)),
        "status": rng.choice(("completed", "completed", "pending", None)),
        "updated_at": start,
        "scd_id": "0" * 32,
        "valid_from": None if rng.random() < 0.08 else start,
        "valid_to": rng.choice(
            (
                None,
                start,
                _random_timestamp(rng),
                _random_timestamp(rng),
                start + timedelta(hours=12),
            )
        ),
    }


def _random_feed_record(rng: random.Random, may_be_unfit: bool) -> dict:
    def format_number(number: int) -> str:
        return rng.choice(("{}", "{}", "+{}", "0{}", " {}.0 ")).format(number)

    def format_timestamp(day: str) -> str:
        return day + rng.choice(
            ("", " 00:00:00", "T02:30:00Z", " 02:30:00.000-23:30 ", " 02:30:00.5")
        )

    record = {
        "order_id": rng.choice(
            (
                format_number(1),
                format_number(2),
                "9223372036854775807",
                "-9223372036854775808",
            )
        ),
        "order_line_id": format_number(rng.randint(1, 2)),
        "order_ts": format_timestamp(
            rng.choice(("2024-03-10", "2024-03-30", "2024-04-03"))
        ),
        "customer_id": format_number(rng.choice((9, 10))),
        "product_id": format_number(9),
        "quantity": format_number(rng.randint(1, 2)),
        "unit_price": rng.choice(
            ("0.003", "1.005", "1.0049", "1.01", "9999999999.994")
        ),
        "currency": rng.choice([text for text in CURRENCIES if text]),
        "country": rng.choice([text for text in COUNTRIES if text]),
        "status": rng.choice(STATUSES),
        "updated_at": format_timestamp(rng.choice(("2024-03-10", "2024-03-30"))),
    }
    for invalid_values, probability in (
        (FILTERED_FIELDS, 0.3),
        (MALFORMED_FIELDS, 0.3 * may_be_unfit),
    ):
        while rng.random() < probability:
            name = rng.choice(list(invalid_values))
            record[name] = rng.choice(invalid_values[name])
    return record


def _random_csv_file(rng: random.Random) -> str:
    header = [
        *LINE_COLUMNS,
        *rng.sample(
            ("note", "note", "", "status", "Country", 'x,\n"y'), rng.randint(0, 3)
        ),
    ]
    rng.shuffle(header)
    header = header[rng.random() < 0.15 :]
    allow_malformed = rng.random() < 0.2

    def format_csv_row(fields: list[str]) -> str:
        quoted = (
            (
                '"{}"'.format(text.replace('"', '""'))
                if set(text) & set(',"\r\n') or rng.random() < 0.2
                else text
            )
            for text in fields
        )
        return ",".join(quoted) + rng.choice(("\n", "\r\n", "\n\r\n"))

    records = [format_csv_row(header)]
    for _ in range(rng.randint(0, 25)):
        record = _random_feed_record(rng, allow_malformed)
        fields = [record.get(name, 'two\n\n"lines",\n') or "" for name in header]
        records.append(
            format_csv_row(
                rng.choice(
                    [fields] * 9 + [fields[:3], [*fields, "more"], header, [" "]]
                )
            )
        )
    text = rng.choice(("", "", "\ufeff", "\ufeff\r\n")) + "".join(records)
    return text.rstrip("\r\n") if rng.random() < 0.3 else text
