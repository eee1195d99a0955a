"""A small edge-case dataset for tests. All names and values are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import TABLE_SCHEMAS

FIRST_DAY = dt.date(2019, 12, 1)
N_DAYS = 450

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
FAMILIES = [
    "TEA",
    "tea",
    "TEA ",
    "",
    "nan",
    "10",
    "2",
    'A, "B"\r\nC\\',
    "\uff21",
    "\U0001f375",
]
STORES = [
    (-4, "Ölby", "North", "A", 1),
    (2, "ÖLBY ", "South", "", 1),
    (10, None, "North", None, 1),
    (11, "nan", None, "A", None),
    (2**40, "Eastwick", " north", "a", 12),
]
UNKNOWN_STORE = 77

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + dt.timedelta(days=offset)


def as_arrow(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the input table's declared schema."""
    schema = pa.schema(
        {col: _ARROW_TYPES[dtype] for col, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(as_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def _random_sales(rng: random.Random, level: float) -> float | None:
    edge_values = [None, math.nan, 0.0, -0.0, -0.5, -1.0, -7.0, level * 40]
    if rng.random() < 0.04:
        return rng.choice(edge_values)
    return round(level * rng.uniform(0.7, 1.3), 3)


def _random_promotion_count(rng: random.Random) -> int | None:
    return rng.choices([0, 1, 6, None, -1], [70, 15, 12, 2, 1])[0]


def _random_transaction_count(rng: random.Random) -> int | None:
    return rng.choices([rng.randrange(900), 0, None, 2**31 - 1], [96, 2, 1, 1])[0]


def _generate_history(
    rng: random.Random, levels: dict[tuple[int, str], float]
) -> list[tuple]:
    spans = [(0, N_DAYS)] * 3 + [
        (84, N_DAYS),
        (85, N_DAYS),
        (3, 17),
        (3, 16),
        (430, N_DAYS),
    ]
    rows = []
    for i, (series, level) in enumerate(levels.items()):
        for offset in range(*spans[i % len(spans)]):
            is_boundary = offset in (
                spans[i % len(spans)][0],
                spans[i % len(spans)][1] - 1,
            )
            n_copies = 1 if is_boundary else rng.choices([0, 1, 2, 4], [3, 94, 2, 1])[0]
            weekend_lift = 1.5 if day(offset).weekday() >= 5 else 1
            for _ in range(0 if offset in (24, 25) else n_copies):
                is_sold_out = i % 3 == 0 and 200 <= offset < 215
                sales = 0.0 if is_sold_out else _random_sales(rng, level * weekend_lift)
                rows.append((day(offset), *series, sales, _random_promotion_count(rng)))
    rows += [(day(offset), 2, "CONSTANT", 0.1, 3) for offset in range(30, N_DAYS)]
    rows += [(day(offset), 10, "NEVER SOLD", 0.0, 0) for offset in range(400, 440)]
    rows += [
        (day(offset), 10, "NEVER COUNTED", None, None) for offset in range(400, 440)
    ]
    rows += [
        (day(offset), 11, "ONLY RETURNS", -3.0, 0) for offset in range(380, N_DAYS)
    ]
    rows += [(day(300), 2, "ONE DAY", float(copy_index), 0) for copy_index in range(70)]
    rows.sort(key=lambda row: row[0].toordinal() + rng.choices([0, 9], [98, 2])[0])
    return [(2**33 + 3 * i, *row) for i, row in enumerate(rows)]


def _generate_events(rng: random.Random) -> list[tuple]:
    locales = [
        ("National", "Nowhere"),
        ("National", None),
        ("Regional", "NORTH "),
        ("Regional", None),
        ("Local", "ölby"),
        ("Local", "Olby"),
        ("Local", "North"),
        ("local", "Ölby"),
        (None, "Ölby"),
    ]
    descriptions = [
        None,
        "",
        " padded ",
        "two\nlines",
        "lone\rreturn",
        'say "hi", \\',
        "#1",
    ]
    rows = [
        (
            day(rng.randrange(-20, N_DAYS + 5)),
            rng.choice(["Holiday", "Event", None]),
            *rng.choice(locales),
            rng.choice(descriptions),
            rng.choice([False, False, True, None]),
        )
        for _ in range(90)
    ]
    return rows + rows[:4]


def _generate_updates(
    rng: random.Random, levels: dict[tuple[int, str], float]
) -> list[tuple]:
    keys = [
        (day(offset), *series)
        for series in levels
        for offset in range(N_DAYS - 4, N_DAYS + 4)
    ]
    keys += [(day(rng.randrange(-5, N_DAYS)), *series) for series in levels]
    keys += [(day(N_DAYS), 99, "NEW"), (day(5), 2, "CONSTANT")]
    reports = [
        (key, rng.randrange(4), rng.random() < 0.25)
        for key in keys
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    reports += [
        ((day(offset), 2, "CONSTANT"), 9, True) for offset in range(N_DAYS - 40, N_DAYS)
    ]
    reports += [((day(300), 2, "ONE DAY"), 9, True)]
    rng.shuffle(reports)
    start = dt.datetime.combine(day(N_DAYS), dt.time(23, 59, 59, 999_999))
    half_day = dt.timedelta(hours=12)
    rows = [
        (
            i,
            start + time_step * half_day,
            *key,
            _random_sales(rng, 20),
            _random_promotion_count(rng),
            withdrawn,
        )
        for i, (key, time_step, withdrawn) in enumerate(reports)
    ]
    return rows + rng.sample(rows, 30)


def _generate_forecasts(
    rng: random.Random, levels: dict[tuple[int, str], float]
) -> list[tuple]:
    rows = [
        (
            forecaster,
            day(offset),
            *series,
            _random_sales(rng, level),
            _random_sales(rng, level),
        )
        for forecaster, start_offset in (
            ("steady", 400),
            ("Steady", 410),
            ("newcomer", 440),
        )
        for series, level in rng.sample(sorted(levels.items()), 18)
        for offset in range(start_offset, N_DAYS)
        for _ in range(rng.choices([0, 1, 2], [5, 90, 5])[0])
    ]
    rows += [
        ("silent", day(440), 2, "TEA", 1.0, None),
        ("silent", day(441), 2, "TEA", -2.0, 1.0),
    ]
    tied_forecasters = ("twin b", "twin a")
    return rows + [
        (forecaster, day(n), 2, "EXACT", 5.0, 5.0)
        for forecaster in tied_forecasters
        for n in range(420, 440)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table except the uploads."""
    rng = random.Random(11)
    store_numbers = [store[0] for store in STORES] + [UNKNOWN_STORE]
    levels = {
        (store, family): rng.choice([0.4, 5, 60, 700])
        for store in store_numbers
        for family in rng.sample(FAMILIES, 4)
    }
    horizon_series = [
        *levels,
        (99, "TEA"),
        (2, "BRAND NEW"),
        *[(10, family) for family in FAMILIES],
    ]
    horizon = [
        (day(offset), *series, _random_promotion_count(rng))
        for series in horizon_series
        for offset in range(N_DAYS - 1, N_DAYS + 18)
        if rng.random() < 0.9
    ]
    transactions = [
        (day(offset), store, _random_transaction_count(rng))
        for store in [*store_numbers, 500]
        for offset in range(N_DAYS)
        if rng.random() < 0.97
    ]
    transactions += rng.sample(transactions, 40) + [transactions[99]] * 50
    oil = [
        (
            day(offset),
            rng.choices([round(rng.uniform(40, 80), 2), None, math.nan], [94, 3, 3])[0],
        )
        for offset in range(4, N_DAYS + 16)
        if day(offset).weekday() < 5 or offset % 5 == 0
    ]
    return {
        "sales_history": _generate_history(rng, levels),
        "sales_horizon": [(i, *row) for i, row in enumerate(horizon)],
        "stores": [*STORES, (600, "Unvisited", "West", "Z", 3)],
        "store_transactions": transactions,
        "oil_prices": oil,
        "holidays_events": _generate_events(rng),
        "past_forecasts": _generate_forecasts(rng, levels),
        "sales_updates": _generate_updates(rng, levels),
    }
