"""Synthetic retailer dataset that covers edge cases and malformed rows."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from demandprep import schemas
from tests.support import make_arrow_table, make_calendar_rows, day_label

FIRST_DAY = date(2015, 2, 3)
LAST_DAY = date(2016, 5, 22)
DATES = [FIRST_DAY + timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1)]
# The calendar extends past the sales date range at both ends.
CALENDAR = make_calendar_rows(FIRST_DAY - timedelta(10), date(2016, 6, 19))
EVENTS = ["Fair", "Fair ", "fair", "none", "None", 'Salt, "Smoke"', "灯祭"]
# Skewed by store: the first store holds a third of all series.
STORES = [
    ("CA_1", "CA", 60),
    ("TX_1", "TX", 40),
    ("WI 1/é", "WI", 40),
    ("007", "NV", 25),
    ("ca_1", "ca", 15),
]
START = datetime(2016, 5, 24, 23, 30)


def write_tables(folder: Path, files: int = 1) -> None:
    """Write each input table as a single Parquet file, or as a directory of part files if `files` > 1."""
    rng = np.random.default_rng(7)
    series = [
        {
            "id": f"{item_index}_{store}",
            "item_id": f'I,"{item_index}"' if item_index == 9 else f"I{item_index}",
            "dept_id": f"C{item_index % 3}_{item_index % 2}",
            "cat_id": f"C{item_index % 3}",
            "store_id": store,
            "state_id": state,
        }
        for store, state, num_items in STORES
        for item_index in range(num_items)
    ]
    series[0] |= {"dept_id": "UNSEEN_1", "cat_id": "UNSEEN"}
    calendar = [
        (
            row
            | {"event_name_1": EVENTS[n // 13 % len(EVENTS)], "event_type_2": "None"}
            if n % 13 == 0
            else row
        )
        for n, row in enumerate(CALENDAR)
    ]
    tables = {
        "sales_wide": _generate_sales(series, rng),
        "retail_calendar": make_arrow_table(calendar[::-1], schemas.CALENDAR),
        "sell_prices": make_arrow_table(_generate_prices(series, rng), schemas.PRICES),
        "sales_feed": make_arrow_table(_generate_feed(series, rng), schemas.FEED),
        "sales_files": _files(SALES_BODIES),
        "price_files": _files(PRICE_BODIES),
        "sales_followups": _files(FOLLOWUP_BODIES),
        "file_series_prices": make_arrow_table(
            _generate_prices(series[:3], rng), schemas.PRICES
        ),
    }
    for name, table in tables.items():
        path = folder / f"{name}.parquet"
        if files == 1:
            pq.write_table(table, path)
            continue
        path.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows), files)
        ):
            pq.write_table(table.take(row_indices), path / f"{file_index}.parquet")


def _generate_sales(series: list[dict], rng: np.random.Generator) -> pa.Table:
    num_days = len(DATES)
    weekend_factor = np.array([1.4 if day.weekday() >= 5 else 1.0 for day in DATES])
    sales = rng.poisson(
        np.exp(rng.normal(0.7, 1.3, (len(series), 1))) * weekend_factor
    ).astype(float)
    for value, fraction in ((np.nan, 0.004), (-1, 0.003), (0.25, 0.003), (250, 0.001)):
        sales[rng.random(sales.shape) < fraction] = value
    for row in sales[::3]:
        gap_start = rng.integers(num_days)
        row[gap_start : gap_start + rng.integers(1, 9)] = np.nan
    test_start = DATES.index(date(2016, 3, 1))
    sales[0] = np.nan
    sales[1] = 0
    sales[2] = rng.choice([0, -0.25, -1.5], num_days)
    sales[3] = 4
    sales[4] = np.where(np.arange(num_days) == num_days - 1, 2, np.nan)
    sales[5, :test_start] = 0
    sales[6, test_start:] = 0
    sales[7, :40] = np.nan
    sales[8, -40:] = np.nan
    labels = {name: [row[name] for row in series] for name in schemas.SERIES_LABELS}
    column_order = rng.permutation(num_days)
    return pa.table(
        labels
        | {
            day_label(DATES[n]): pa.array(sales[:, n], from_pandas=True)
            for n in column_order
        }
    )


def _generate_prices(series: list[dict], rng: np.random.Generator) -> list[dict]:
    weeks = sorted({row["wm_yr_wk"] for row in CALENDAR}) + [999_999]
    rows = []
    for series_row in [
        *series[:10],
        *series[12:],
        {"item_id": "I999", "store_id": "GONE"},
    ]:
        price = round(rng.uniform(1, 12), 2)
        for week in weeks[rng.choice([0, 0, 5, 40]) :]:
            price = round(price * rng.choice([1, 0.9, 1.1], p=[0.8, 0.1, 0.1]), 2)
            sell_price = rng.choice(
                [price, None, 0.0, -1.0], p=[0.96, 0.02, 0.01, 0.01]
            )
            rows += [
                series_row | {"wm_yr_wk": week, "sell_price": sell_price}
            ] * rng.choice(3, p=[0.1, 0.85, 0.05])
    return rows + rows[100:101] * (len(rows) // 2)


def _generate_feed(series: list[dict], rng: np.random.Generator) -> list[dict]:
    day_labels = [row["d"] for row in CALENDAR]
    series_days = [
        (series_row, label)
        for series_row in series[:30]
        for label in day_labels[-28:-3]
    ]
    series_days += [
        (series[rng.integers(150)], day_labels[rng.integers(len(day_labels) - 3)])
        for _ in range(400)
    ]
    series_days += [(series[20], day_labels[-20])] * 300
    corruptions = [
        {name: None} for name in ("item_id", "store_id", "state_id", "d", "sales")
    ]
    corruptions += [
        {"d": ""},
        {"d": "d_0"},
        {"store_id": "CA_1 "},
        {"item_id": "I999"},
        {"state_id": ""},
    ]
    rows = [
        series_row
        | {
            "report_id": int(report_id),
            "d": label,
            "sales": rng.choice([0, 1, 2, 3, -1, 0.25, 90]),
            "reported_at": START + timedelta(days=int(rng.integers(30))),
            "note": rng.choice([None, "", "recount\n" * 300]),
        }
        | (corruptions[report_id % len(corruptions)] if rng.random() < 0.05 else {})
        for report_id, (series_row, label) in zip(
            rng.permutation(len(series_days)), series_days, strict=True
        )
    ]
    rows += rows[::20] + rows[5:6] * (len(rows) // 2)
    return [rows[n] for n in rng.permutation(len(rows))]


def _files(bodies: list[str | None]) -> pa.Table:
    rows = [
        dict(
            file_id=100 - n,
            file_name=f"{n % 4}.csv",
            received_at=START + timedelta(n // 3),
            body=body,
        )
        for n, body in enumerate([*bodies, bodies[0], None, "", "\n\n"])
    ]
    return make_arrow_table(rows, schemas.RECEIVED_FILES)


# Synthetic CSV file contents, deliberately malformed.
SALES_BODIES = [
    "item_id,store_id,state_id,d_1900,d_1901\nI1,CA_1,CA,1,2\n\nI1,CA_1,CA,3,NA\nI2,CA_1,,-0.25,\n",
    '\ufeff"d_1909",dept_id,"state_id",store_id,item_id,d_x\r\n"9",3x,CA,CA_1,I1,1\r\n4,,TX," S","a,""b""",2',
    "item_id,store_id,state_id,d_1900\nI3,CA_1,CA\nI3,CA_1,CA,1,2\nnull,CA_1,CA,x\nI3,CA_1,CA,1e3\n"
    'I3,CA_1,CA, 1\nI3,CA_1,CA,1.\nI3,CA_1,CA,"4,9"\nI3,CA_1,CA,٣\n \nI3,"",CA,1\n',
    "Item_id,store_id,state_id,d_1900\nI4,CA_1,CA,1\nshort\n",
    "item_id,store_id,state_id,d_1900",
    "item_id,store_id,state_id\nI5,CA_1,CA\n",
    "item_id,store_id,state_id,d_1930\n"
    + "".join(f"N{n},TX_1,TX,{n}\n" for n in range(600)),
]
FOLLOWUP_BODIES = [
    "item_id,store_id,state_id,d_1900,d_0,d_1970\nI1,CA_1,,7,8,9\nI2,CA_1,TX,,1,1\n",
    "d_1850,d_1940,item_id,store_id,state_id\n5,6,I1,CA_1,WI\n2,2,I1,CA_1,\n1,x,I2,CA_1,CA\n",
    "item_id,store_id,state_id,d_0\nONLY_UNDATED,CA_1,CA,1\n",
]
PRICE_BODIES = [
    "store_id,item_id,wm_yr_wk,sell_price\nCA_1,I20,201610,2.5\nCA_1,I20,201610,2.75\nCA_1,I20,201610,0\n",
    'remark,sell_price,wm_yr_wk,item_id,store_id\r\n"a, ""b""",3,201610,I20,CA_1\r\n,-1,201611,I20,CA_1\r\n'
    f'"{"long, " * 5000}",N/A,201612,I20,CA_1\r\n,4,007,NEW,CA_1',
    "store_id,item_id,wm_yr_wk,sell_price\nCA_1,I1,NA,1\nCA_1,I1,W2,1\nCA_1,I1,-2,1\nCA_1,I1,201610,$4\n"
    "CA_1,I1,1234567890123456789,1\nCA_1,I1\nCA_1,I1,201601,1.5\n",
    "store,item_id,wm_yr_wk,sell_price\nCA_1,I1,201610,1\n",
]
