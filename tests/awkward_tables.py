"""Small synthetic raw tables covering the edge cases and data quality issues that the jobs must handle."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rankfold.settings import CHARACTERISTICS
from rankfold.sources import schemas
from tests.support import month_end

NAN = float("nan")
STOCKS = [*range(1, 22), -5, 2**40 + 1]
MONTHS = [month_end(2009, month) for month in range(1, 109)]
MODELS = [
    "plain",
    "Plain",
    " padded ",
    "a/b+c=%20",
    'quo"te,comma',
    "ünï 模型",
    "",
    "x" * 300,
    "it's ${x} \\",
]
NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "inf",
    "-Infinity",
    "1e999",
    "0x10",
    "1d",
    "1f",
    "1_0",
    "١٢",
    "\t1",
    "1\t",
    "--1",
    "1e",
    ".",
    " 7 ",
    "+.5",
    "5.",
    "-0",
    "1E-3",
    "1e-999",
    "0." + "3" * 4000,
    "9" * 4000,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(output_dir: Path, name: str, schema: str, rows: list[tuple]) -> None:
    arrow_schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in schema.split(",")
    )
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(table, f"{output_dir}/{name}.parquet")


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    features_ddl = ", ".join(f"{name} double" for name in CHARACTERISTICS)
    macro_ddl = ", ".join(
        f"{name} double" for name in "dp ep bm ntis tbl lty aaa baa svar infl".split()
    )
    tables = {
        "monthly_prices": (schemas.MONTHLY_PRICES_SCHEMA, _make_price_rows(rng)),
        "listing_history": (schemas.LISTING_HISTORY_SCHEMA, _make_listing_rows()),
        "stock_characteristics": (
            f"permno bigint, yyyymm int, {features_ddl}, sic2 int",
            _make_characteristic_rows(rng),
        ),
        "characteristic_lines": (
            schemas.CHARACTERISTIC_LINES_SCHEMA,
            _make_characteristic_line_rows(),
        ),
        "signal_values": (schemas.SIGNAL_VALUES_SCHEMA, _make_signal_rows(rng)),
        "signal_crosswalk": (schemas.SIGNAL_CROSSWALK_SCHEMA, list(_CROSSWALK.items())),
        "macro_series": (f"month_start date, {macro_ddl}", _macro(rng)),
        "market_factors": (schemas.MARKET_FACTORS_SCHEMA, _make_factor_rows(rng)),
        "recessions": (schemas.RECESSIONS_SCHEMA, list(_RECESSIONS)),
        "forecasts": (
            schemas.FORECASTS_SCHEMA,
            _make_forecast_rows(rng, MODELS, [*MONTHS[:24], *MONTHS[36:44]]),
        ),
        "forecast_reruns": (
            schemas.FORECASTS_SCHEMA,
            _make_forecast_rows(rng, ["Plain", "", "new"], MONTHS[20:30]),
        ),
        "fold_importances": (
            schemas.FOLD_IMPORTANCES_SCHEMA,
            _make_importance_rows(rng),
        ),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, name, schema, rows)


def _inject_missing(
    rng: random.Random, value: float, missing_rate: float
) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _to_yyyymm(day: date) -> int:
    return day.year * 100 + day.month


def _make_price_rows(rng: random.Random) -> list[tuple]:
    dates = [*MONTHS, date(1970, 12, 31), date(2026, 1, 1)]
    keys = [
        (stock, day - timedelta(rng.choice([0, 0, 2])))
        for stock in STOCKS
        for day in dates
    ]
    keys += [(stock, day.replace(day=10)) for stock, day in rng.sample(keys, 80)]
    keys += rng.choices(keys, k=300) + [keys[0]] * 200
    rng.shuffle(keys)
    rows = [
        (
            record_id,
            stock,
            day,
            _inject_missing(
                rng, -1.0 if rng.random() < 0.003 else rng.gauss(0.01, 0.1), 0.02
            ),
            _inject_missing(rng, rng.gauss(0, 0.1), 0.1),
            _inject_missing(
                rng,
                (
                    rng.choice([0.0, -0.0])
                    if rng.random() < 0.03
                    else rng.uniform(-20, 90)
                ),
                0.03,
            ),
            _inject_missing(
                rng,
                (
                    rng.choice([0.0, -5.0])
                    if rng.random() < 0.02
                    else rng.uniform(100, 9000)
                ),
                0.02,
            ),
            _inject_missing(rng, rng.uniform(0, 1e6), 0.1),
            datetime(rng.choice([2010, 2016, 2017, 2019]), 1, 1)
            - timedelta(microseconds=rng.choice([0, 1])),
        )
        for record_id, (stock, day) in enumerate(keys, -10)
    ]
    return rows + rng.choices(rows, k=200)


def _make_listing_rows() -> list[tuple]:
    full_date_range = date(1960, 1, 1), date(9999, 12, 31)
    rows = [
        (stock, *full_date_range, 10, 1, 1000 + stock % 3 * 950, " Ünï ")
        for stock in STOCKS[2:]
    ]
    rows += [
        (2, date(2010, 3, 31), date(2012, 5, 31), 11, 1, None, None),
        (2, date(2013, 1, 1), None, 11, 1, 500, "open"),
        (3, date(2011, 1, 1), date(2014, 1, 1), 11, 1, 0, "overlaps"),
        (
            4,
            date(2011, 1, 1),
            date(2014, 1, 1),
            11,
            3,
            7000,
            "overlaps, but not eligible",
        ),
        (5, date(2015, 1, 1), date(2012, 1, 1), 10, 1, 8000, "ends before it starts"),
        (
            6,
            date(2017, 6, 1),
            date(2020, 1, 1),
            10,
            1,
            1500,
            "industry that appears late",
        ),
        (
            7,
            date(2010, 2, 1),
            date(2010, 2, 28),
            10,
            1,
            9900,
            "industry seen only in a thin month",
        ),
        (8, date(2012, 1, 1), date(2013, 1, 1), None, None, 100, "no codes"),
    ]
    return rows + rows[::4]


def _make_characteristic_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for day in [*MONTHS[:98], date(1970, 12, 31), date(1971, 1, 31)]:
        stocks = (
            [7, 8, 9]
            if day == date(2010, 2, 28)
            else [*rng.sample(STOCKS, 21), 900, 901]
        )
        kinds = rng.choices(
            ["spread"] * 12 + ["tied"] * 5 + ["constant", "empty", "single"],
            k=len(CHARACTERISTICS),
        )
        for stock in stocks:
            generators = {
                "spread": lambda: _inject_missing(rng, rng.gauss(0, 1) ** 3, 0.1),
                "tied": lambda: _inject_missing(
                    rng, rng.choice([0.0, -0.0, 0.0, 1.0, 2.5]), 0.1
                ),
                "constant": lambda: _inject_missing(rng, 0.1, 0.2),
                "empty": lambda: _inject_missing(rng, 0.0, 1),
                "single": lambda: 3.0 if stock == stocks[0] else None,
            }
            rows.append(
                (
                    stock,
                    _to_yyyymm(day),
                    *(generators[kind]() for kind in kinds),
                    rng.choice([None, 10, 20]),
                )
            )
    return rows


def _make_characteristic_line_rows() -> list[tuple]:
    keys = [
        "1,20070131",
        " 007 , 20080229 ",
        "1,20070229",
        "1,2007013",
        "1,00000131",
        "-1,20070131",
        "1.0,20070131",
    ]
    keys += [
        ",20070131",
        "1,",
        "9" * 18 + ",20070131",
        "9" * 19 + ",20070131",
        "1,2007-1-31",
    ]
    malformed_lines = [None, "", "  ", "1,20070131", "1,20070131,1,2,3,4"]
    numeric_lines = [f"{text or ''},{text or ''},200702,5" for text in NUMERIC_STRINGS]
    files = {
        1: [
            " PermNo ,DATE,bm,BM,unknown",
            *(f"{key},1,2,x" for key in keys),
            *malformed_lines,
        ],
        2: ["sic2,beta,yyyymm,permno", *numeric_lines, "1,1,200713,5"],
        3: [
            "yyyymm,date,permno",
            "200701,20070315,5",
            "200701,,5",
            "yyyymm,date,permno",
            "200701,20070315,5",
        ],
        4: [None, "1,20070131"],
        5: ["permno,bm", "1,2"],
        6: ["permno,date"],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        *rows,
        (7, 2, "permno,date"),
        (7, 3, "1,20070131"),
        (3, 9, "1,20071231,6"),
        (3, 10**12, "1,20071130,6"),
    ]


_CROSSWALK = {
    "mvel1": "Size",
    "beta": "Beta",
    "betasq": "Beta",
    "acc": "it's ${acc} \\",
    "absacc": "it's ${acc} \\",
    "bm": "B/M ü",
    "mom12m": "size",
    "ep": "NeverDelivered",
    "sp": "OnlyTooEarly",
    "not_a_characteristic": "",
}


def _make_signal_rows(rng: random.Random) -> list[tuple]:
    names = ["Size", "size", "Size ", "Beta", "it's ${acc} \\", "B/M ü", "", "Unneeded"]
    keys = [
        (name, stock, _to_yyyymm(day))
        for name in names
        for stock in [*STOCKS, 902]
        for day in MONTHS[94:]
    ]
    keys = rng.sample(keys, 2200) + [
        ("Size", 1, month) for month in (201700, 201713, 20171, -1, 202412, 202501)
    ]
    keys += rng.choices(keys, k=500) + [keys[0]] * 300 + [("OnlyTooEarly", 1, 201612)]
    rng.shuffle(keys)
    rows = [
        (
            record_id,
            *key,
            (
                rng.choice([*NUMERIC_STRINGS, "1,25", "1\n"])
                if rng.random() < 0.15
                else f"{rng.gauss(0, 1):.2f}"
            ),
            datetime(rng.choice([2017, 2020]), 5, 1),
        )
        for record_id, key in enumerate(keys)
    ]
    rows += [
        (-1 - i, "Constant", stock, 201703, "0.1", datetime(2017, 5, 1))
        for i, stock in enumerate(STOCKS)
    ]
    return rows + rng.choices(rows, k=200)


def _macro(rng: random.Random) -> list[tuple]:
    dates = [
        date(1959, 12, 31),
        date(1970, 12, 31),
        date(1971, 1, 31),
        *MONTHS[:40],
        *MONTHS[41:],
        date(2026, 1, 31),
    ]
    return [
        (
            day.replace(day=1),
            *(_inject_missing(rng, rng.gauss(0.3, 0.1), 0.02) for _ in range(10)),
        )
        for day in dates
    ]


def _make_factor_rows(rng: random.Random) -> list[tuple]:
    dates = [date(1970, 12, 31), *MONTHS[:7], *MONTHS[8:], date(2026, 1, 31)]
    rows = [
        (day, [rng.gauss(0.5, 3) for _ in range(3)] + [rng.choice([0.0, 0.2])])
        for day in dates
    ]
    return [
        (_to_yyyymm(day), *(_inject_missing(rng, value, 0.02) for value in values))
        for day, values in rows
    ]


_RECESSIONS = (
    (date(1980, 1, 1), date(1980, 7, 1)),
    (date(2008, 1, 1), date(2009, 1, 31)),
    (date(2009, 5, 31), date(2009, 11, 29)),
    (date(2009, 8, 15), date(2010, 2, 28)),
    (date(2010, 6, 2), date(2010, 6, 2)),
    (date(2012, 7, 1), date(2030, 1, 1)),
)


def _make_forecast_rows(
    rng: random.Random, models: list[str], months: list[date]
) -> list[tuple]:
    rows = []
    for model_index, model in enumerate(models):
        missing_rate = 0.02 if model_index % 3 == 2 else 0
        for day in months[: 1 if model_index == 7 else 2 if model_index == 8 else None]:
            num_levels = rng.choice([1, 2, 5, 30, *[10**9] * 12])
            for stock in range(rng.choice([7, 10, 11, 21, 21, 34, 41, 60])):
                y_pred = (
                    (rng.randrange(num_levels) - num_levels // 2)
                    / num_levels
                    * rng.choice([0.1, -0.1])
                )
                y_true = _inject_missing(
                    rng, rng.gauss(0, 0.9 if model_index == 1 else 0.1), missing_rate
                )
                rows.append(
                    (
                        model,
                        stock,
                        day,
                        rng.lognormvariate(3, 2),
                        y_true,
                        _inject_missing(rng, y_pred, missing_rate),
                    )
                )
    return rows + [("all zero", stock, months[0], 1.0, 0.0, 0.0) for stock in range(12)]


def _make_importance_rows(rng: random.Random) -> list[tuple]:
    features = [*CHARACTERISTICS, "BM", "bm ", "é"]
    rows = [
        (model, year, feature, _inject_missing(rng, rng.randrange(4) / 4, 0.1))
        for model in MODELS[:4]
        for year in rng.sample(range(2009, 2015), 3)
        for feature in rng.sample(features, 20)
    ]
    return [*rows, ("all zero", 2010, "bm", 0.0), ("all zero", 2011, "ep", None)]
