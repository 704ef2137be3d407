"""A small shop dataset that satisfies the table contracts and covers as many edge cases as possible.

All values, including the malformed CSV text, are synthetic.
"""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq

from replenish.config import MODEL_ORDER
from tests.helpers import to_arrow_table, day

SHIPPING_TABLES = {
    "lineitem": "l_partkey BIGINT, l_shipdate TIMESTAMP_NTZ, l_quantity DOUBLE",
    "part": "p_partkey BIGINT, p_brand STRING, p_type STRING",
}

START = datetime.date(2023, 9, 20)
CATEGORIES = [
    "Toys",
    "toys",
    "Toys ",
    'Records 12"',
    "Bath, Bed",
    "Caf\u00e9",
    "Cafe\u0301",
    "",
]
CATEGORIES += ["all", "two\nlines", "cr\r\nlf", "back\\slash", " ", "#1", "null", '"']
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_SKUS = ["a", "A", "a ", " a", "", "all", 'q"uote,', "\uff5e", "\U0001f9f8"]

CSV_HEADERS = ["date,sku_id,category,units_sold"] * 4 + [
    'units_sold,"category",note,sku_id,date',
    ",date,,sku_id,category,units_sold",
    "date,sku_id,category,qty",
    "Date,sku_id,category,units_sold",
    "date,date,sku_id,category,units_sold",
    'date,"sku_id,category,units_sold',
    "",
]
CSV_FIELD_VALUES = {
    "date": ["2024-02-28", "2024-02-29", '"2024-03-01"', "1500-01-01"] * 5
    + [
        "2023-02-29",
        "01/03/2024",
        "2024-3-1",
        " 2024-03-01",
        "0000-01-01",
        "2024-03-01\r",
        "",
    ],
    "sku_id": ["a", "A", '"a"', '"x,""y"""', " "] * 3
    + ["", '""', 'a"b', '"a"b', '"open'],
    "category": ["Toys", '"Bath, Bed"', '""""', "", '""', "\U0001f9f8", '","'],
    "units_sold": ["0", "-3", "12.0", "007", '"5"', "", "-0"] * 2
    + [
        "2.5",
        "12.00",
        "+1",
        "1e3",
        '"1,204"',
        "\uff11",
        "9" * 19,
        "9" * 15,
        "-",
        "4 ",
        ".0",
    ],
}


def write_tables(folder, tables):
    for name, rows in tables.items():
        schema = SHIPPING_TABLES.get(name, name)
        pq.write_table(to_arrow_table(rows, schema), Path(folder) / f"{name}.parquet")
    return str(folder)


class EdgeCaseDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.sales = self._sales()
        self.skus = sorted({row[1] for row in self.sales}) + ["unstocked"]

    def tables(self):
        base_tables = {
            "daily_sales": self.sales,
            "order_lines": self._order_lines(),
            "sales_updates": self._updates(),
            "saved_metrics": self._metrics(),
            "forecast_log": self._forecasts(),
            "stock_counts": self._counts(),
            "lineitem": self._shipments(),
        }
        tables = {
            name: rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[-1:] * (len(rows) // 2)
            for name, rows in base_tables.items()
        }
        tables |= {
            "sku_catalog": self._catalog(),
            "sales_csv_lines": self._csv_lines(),
            "inventory_policies": self._policies(),
            "promo_calendar": self._campaigns(),
            "part": [
                (i, self.pick("x", "y", None), self.pick("A", "B", None))
                for i in range(18)
            ],
        }
        return {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }

    def pick(self, *options):
        return self.random.choice(options)

    def moment(self, n_days, first_day=0):
        date = day(first_day + self.random.randrange(n_days), START)
        return datetime.datetime.combine(
            date, self.pick(datetime.time.min, datetime.time.max)
        )

    def _sales(self):
        def generate_units(n, base=0):
            return [base + self.random.randrange(20) for _ in range(n)]

        units_by_sku = {
            "long": generate_units(400),
            "zero": [0] * 45,
            "constant": [7] * 49,
            "step": [3] * 35 + [4] + [3] * 35 + [2],
            "negative": generate_units(45, -30),
            "unknown": [None] * 35,
            "hole": generate_units(34) + [None] + generate_units(40),
            "large": generate_units(45, 2**20 - 10),
            "bulk": generate_units(32) + [4 * 10**9] + generate_units(40),
            **{f"rows_{n}": generate_units(n) for n in (1, 2, 7, 30, 31, 32)},
        }
        rows = [
            (day(i, START), sku, "Toys", units_sold)
            for sku, units in units_by_sku.items()
            for i, units_sold in enumerate(units)
        ]
        for sku in EDGE_CASE_SKUS:
            start_offset = self.random.randrange(120)
            default_category = self.pick(*CATEGORIES)
            for offset in self.random.sample(range(70), 60):
                category = self.pick(*[default_category] * 40, None, None, *CATEGORIES)
                rows.append(
                    (
                        day(start_offset + offset, START),
                        sku,
                        category,
                        self.pick(0, 0, 1, 5, -1),
                    )
                )
        return rows

    def _order_lines(self):
        lines = []
        for i in range(900):
            sku = self.pick(*["long"] * 12, *self.skus, None, f"rare_{i % 9}")
            ordered_at = self.moment(70, first_day=40)
            received_at = ordered_at + datetime.timedelta(
                days=self.pick(0, 0, 0, 3, 50, -1)
            )
            units = self.pick(
                1, 1, 2, 9, 40, 0, -2, None, 2**31 - 1 if sku == "bulk" else 1
            )
            lines.append(
                (i, i // 2, sku, ordered_at if i % 50 else None, received_at, units)
            )
        return lines

    def _updates(self):
        targets = self.random.sample(self.sales, 25) + [
            (START, "rows_1"),
            (START, "new"),
        ]
        targets += [(day(30, START), "rows_30"), (day(34, START), "hole")]
        targets += [(None, "a"), (START, None)]
        operations = ["upsert"] * 4 + ["delete", "delete", "UPSERT", None]
        return [
            (i, self.moment(9), self.pick(*operations), *self.pick(*targets)[:2])
            + (self.pick("Toys", "Toys", "", None), self.pick(0, 3, 7, -4, None))
            for i in range(-5, 70)
        ]

    def _metrics(self):
        return [
            (
                sku,
                model,
                *(self.pick(0.0, 1.25, 1.35, 64.65, 7.0, None) for _ in range(3)),
            )
            for sku in self.skus
            for model in (*MODEL_ORDER, "randomforest", "")
            if self.random.random() < 0.7
        ]

    def _forecasts(self):
        return [
            (i, self.pick(*self.skus), day(self.random.randrange(38, 54), START))
            + (self.moment(12, first_day=35),)
            + tuple(self.pick(0.0, 7.0, 3.25, 11.1, -9.5, None) for _ in range(3))
            for i in range(700)
        ]

    def _counts(self):
        return [
            (i, self.pick(*["long"] * 12, *self.skus, None), self.moment(6))
            + (self.pick(-5, 0, 35, 60, 900, None), self.pick(0, 20, None))
            for i in range(400)
        ]

    def _shipments(self):
        quantities = [1.0, 2.5, 0.1, 30.0, 0.0, -1.0, None, float("inf"), float("nan")]
        return [
            (self.pick(None, *range(20)), self.pick(None, *[self.moment(9)] * 9))
            + (self.pick(*quantities),)
            for _ in range(150)
        ]

    def _catalog(self):
        return [
            (sku, self.pick("Toys", "Toys", "toys", "", None), None, None)
            + (self.pick(0.01, 3.5, 3.5, 900.0, 0.0, -2.0, None),)
            for sku in self.skus
            if self.random.random() < 0.9
        ]

    def _csv_lines(self):
        lines = [
            ("headless.csv", 2, "2024-02-28,a,Toys,1"),
            ("bare.csv", 1, CSV_HEADERS[0]),
        ]
        for file_index, header in enumerate(CSV_HEADERS):
            file_name = f"{self.pick(*EDGE_CASE_SKUS)}{file_index}.csv"
            lines.append((file_name, 1, header))
            for line_no in self.random.sample(range(2, 200), 60):
                options = [
                    CSV_FIELD_VALUES.get(c.strip('"'), ["", '"x,y"'])
                    for c in header.split(",")
                ]
                text = ",".join(self.pick(*values) for values in options)
                lines.append(
                    (
                        file_name,
                        line_no,
                        self.pick(*[text] * 20, text + ",", header, "", None),
                    )
                )
        return lines

    def _policies(self):
        return [
            (
                i,
                self.pick(*self.skus),
                day(self.pick(-400, 10, 11, 11, 41, 42, 150, 900), START),
            )
            + (
                self.pick(0, 3, 60, -1, None),
                self.pick(0.5, 0.4, 0.999, 0.01, 0, 1, 95, None),
            )
            + (
                self.pick(0.0, 12.5, 80.0, -1.0, None),
                self.pick(0.5, 20.0, 20.0, 0.0, None),
            )
            for i in range(120)
        ]

    def _campaigns(self):
        month_days = [101, 229, 301, 925, 1001, 1015, 1131, 1231]
        return [
            (
                i,
                None,
                self.pick(None, "Toys", *CATEGORIES[:3], ""),
                self.pick(*month_days),
            )
            + (self.pick(*month_days), self.pick(0.0, 0.5, 0.5, 1.0, None))
            for i in range(9)
        ]
