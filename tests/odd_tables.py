"""Generate a data folder of edge-case tables.

All data is synthetic, including the corrupted cells and malformed files. The data is skewed: one
asset holds a third of the rows. Scores, caps and thresholds come from short lists to produce ties.
"""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from swellcast.schema import BAR_COLUMNS, MEASURES
from tests.builders import make_csv_text, day, quote

SKEWED_ASSET = "Busy"
# The last two sort one way by code point and the other way in UTF-16.
ASSETS = [
    *(f"Coin {number}" for number in range(12)),
    "coin 1",
    "Café",
    "Cafe\u0301",
    "Ｚ",
    "🚀",
]
BAD_NUMBERS = [
    None,
    "",
    "NA",
    "oops",
    "inf",
    "1e999",
    "$3",
    "1d",
    "0x1p3",
    "0",
    "-1",
    " 2.5 ",
]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "17/05/2022",
    "2021-1-5",
    "2021-01-05T23:00:00-05:00",
]
BAD_NAMES = [None, "", "\u3000", "null", " NA", f"\t{SKEWED_ASSET}\xa0"]
SCORES = [
    None,
    math.nan,
    math.inf,
    -0.01,
    0.0,
    0.0125,
    0.02,
    0.035,
    0.05,
    0.05,
    0.08,
    0.3,
]


def _random_timestamp(generator):
    start = datetime.datetime(2021, 3, 1, tzinfo=datetime.UTC)
    return start + datetime.timedelta(hours=11 * generator.randrange(40))


def _random_asset(generator):
    return SKEWED_ASSET if generator.random() < 1 / 3 else generator.choice(ASSETS)


def _make_dirty_quote(generator, days):
    close = generator.lognormvariate(3, 0.02)
    cells = quote(
        _random_asset(generator),
        generator.choice(days),
        close,
        high=close * 1.1,
        low=close - 1,
    )
    cells["timestamp"] = f"{cells['date']}T23:59:59.999Z"
    bad_values_by_column = {
        "date": BAD_DATES,
        "timestamp": BAD_DATES,
        "crypto_name": BAD_NAMES,
    }
    for name, bad_values in (
        dict.fromkeys(MEASURES, BAD_NUMBERS) | bad_values_by_column
    ).items():
        if generator.random() < 0.08:
            cells[name] = generator.choice(bad_values)
    return {name: cells[name] for name in BAR_COLUMNS}


def _make_raw_bars(generator):
    quotes = [_make_dirty_quote(generator, range(60)) for _ in range(1200)]
    quotes += [quote("Still", offset, 0.1, volume=1e15 / 3) for offset in range(40)]
    quotes += [quote("No close", offset, None) for offset in range(12)]
    quotes += [quote("One bar", 3, 5), quote("Undated", 0, 5, date="soon")]
    return [
        {"row_id": (index - 600) * 2**52, **cells} for index, cells in enumerate(quotes)
    ]


def _make_bar_updates(generator):
    quotes = [_make_dirty_quote(generator, range(40, 80)) for _ in range(600)]
    quotes += [
        quote("No close", 20, 7),
        *(quote("New", 60 + n, 1 + n % 3) for n in range(10)),
    ]
    rows = [
        {"update_id": index, "received_at": _random_timestamp(generator), **cells}
        for index, cells in enumerate(quotes)
    ]
    return rows + generator.sample(rows, 30) + rows[:1] * 300


def _make_bar_files(generator):
    csv_texts = [
        make_csv_text(_make_dirty_quote(generator, range(30)) for _ in range(80))
        for _ in range(6)
    ]
    header = make_csv_text([])
    contents = [
        *csv_texts,
        csv_texts[0],
        "\ufeff\r\n"
        + csv_texts[1].replace("\n", "\r\n").replace("market_cap", " marketCap "),
        header
        + '1,2,3,4,5,6,,"Comma, ""Inc""",2021-01-01\n\n1,2\n"open,1\n'
        + "1," * 9
        + "\n \n",
        csv_texts[2].replace("volume", "close"),
        header,
        "\n\n",
        "",
        None,
    ]
    return [
        {"file_id": 7 * index, "file_name": "bars.csv", "content": content}
        for index, content in enumerate(contents)
    ]


def _make_forecasts(generator):
    rows = [
        {
            "forecast_id": index,
            "model_name": generator.choice(["first", "second", "Second"]),
            "scored_at": _random_timestamp(generator),
            "crypto_name": _random_asset(generator) if index % 20 else "Still",
            "date": day(generator.randrange(70)),
            "close": generator.choice([None, math.nan, 3.5]),
            "market_cap": generator.choice(
                [None, math.inf, -1.0, 999.96, 1250.0, 2.5e9, 3e19]
            ),
            "predicted_volatility": generator.choice(SCORES),
            "predicted_high": generator.choice([None, 0, 0, 1, 2]),
        }
        for index in range(900)
    ]
    return rows + generator.sample(rows, 30) + rows[:1] * 450


def _make_search_trials(generator):
    param_names = "max_depth max_leaf_nodes min_samples_leaf l2_regularization max_bins n_estimators"
    return [
        {
            "trial_id": index,
            "search_id": generator.choice([1, 1, 2, 3, 4, 5 + index % 9]),
            "scoring": generator.choice(["neg_rmse", "balanced_accuracy"]),
            "family": generator.choice(
                ["hist_gradient_boosting", "gradient_boosting", "forest"]
            ),
            "candidate": generator.randrange(4),
            "fold": generator.randrange(-1, 6),
            "params": {
                "learning_rate": index / 1e4,
                **dict.fromkeys(param_names.split(), 3),
            },
            "score": generator.choice(
                [None, math.nan, -math.inf, *[-0.25] * 30, -0.5, -0.125]
            ),
        }
        for index in range(2000)
    ]


def _make_dashboard_views(generator):
    return [
        {
            "view_id": index,
            "threshold": generator.choice(SCORES),
            "focus_mode": generator.choice(
                [None, "Large caps", "Smaller caps", "large caps"]
            ),
            "crypto_name": generator.choice(
                [_random_asset(generator), _random_asset(generator), None, "Nobody"]
            ),
            "horizon": generator.choice([None, -3, 60, 2**31 - 1]),
        }
        for index in range(60)
    ]


_PARAMS_TYPE = pa.struct(
    {
        "learning_rate": pa.float64(),
        "max_depth": pa.int32(),
        "max_leaf_nodes": pa.int32(),
        "min_samples_leaf": pa.int32(),
        "l2_regularization": pa.float64(),
        "max_bins": pa.int32(),
        "n_estimators": pa.int32(),
        "subsample": pa.float64(),
    }
)
_COLUMN_TYPES = {"params": _PARAMS_TYPE} | dict.fromkeys(
    ["predicted_high", "candidate", "fold", "horizon"], pa.int32()
)
_BUILDERS = {
    "raw_bars": _make_raw_bars,
    "bar_updates": _make_bar_updates,
    "bar_files": _make_bar_files,
    "forecasts": _make_forecasts,
    "search_trials": _make_search_trials,
    "dashboard_views": _make_dashboard_views,
}


def write_all_tables(folder, seed=1):
    """Write all six tables as Parquet, with rows in random order."""
    generator = random.Random(seed)
    for name, build in _BUILDERS.items():
        table = pa.Table.from_pylist(build(generator))
        types = {
            field.name: _COLUMN_TYPES.get(field.name, field.type)
            for field in table.schema
        }
        shuffled = table.cast(pa.schema(types)).take(
            generator.sample(range(len(table)), len(table))
        )
        pq.write_table(shuffled, folder / f"{name}.parquet")
