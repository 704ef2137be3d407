"""Tests for seller file parsing, validation and deduplication. Malformed inputs are synthetic."""

import csv
import io
import random

from pyspark.sql import functions as F

from replenish.functions.csv_fields import field_text, split_fields
from replenish.operators import seller_files
from tests.helpers import day, collect_sorted, table

HEADER = "date,sku_id,category,units_sold"


def check_file_lines(spark, **files):
    lines = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    ]
    return seller_files.validate_lines(table(spark, lines, "sales_csv_lines"))


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, lines, expected = random.Random(0), [], []
    for i in range(1000):
        fields = [
            "".join(rng.choices('a,"\\ ', k=rng.randrange(4))) for _ in range(i % 5 + 1)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        lines.append((i, buffer.getvalue().removesuffix("\r\n")))
        expected.append((i, [field or None for field in fields]))
    parsed_fields = F.transform(split_fields(F.col("line")), field_text)
    assert (
        collect_sorted(table(spark, lines, "i INT, line STRING"), "i", parsed_fields)
        == expected
    )


def test_rejection_reason_is_first_failed_validation(spark):
    reasons = {
        "x,,Toys": "bad_shape",
        '2024-01-01,a,"Toys,1': "bad_shape",
        '2024-01-01,a, "Toys",1': "bad_shape",
        'x,"",Toys,x': "missing_sku",
        HEADER: "bad_date",
        "2023-02-29,a,Toys,x": "bad_date",
        "2024-01-01,a,Toys,1.00": "bad_units",
        f"2024-01-01,a,Toys,{'1' * 19}": "bad_units",
        f"2024-02-29, ,,-{'9' * 18}.0": None,
    }
    lines = check_file_lines(
        spark, good=[HEADER, *reasons], renamed=["date,sku_id,category,qty", ""]
    )
    assert dict(
        collect_sorted(lines.filter("file_name = 'good'"), "line_no", "reason")
    ) == dict(enumerate(reasons.values(), 2))
    assert collect_sorted(lines.filter("file_name = 'renamed'"), "reason") == [
        ("bad_header",)
    ]


def test_deduplicate_sales_keeps_latest_record_even_with_nulls(spark):
    first_file = [
        HEADER,
        "2024-01-01,a,Toys,1",
        "2024-01-02,a,Toys,2",
        "2024-01-02,a,Toys,3",
    ]
    second_file = [
        "units_sold,note,category,sku_id,date",
        ",,,a,2024-01-01",
        "x,,,a,2024-01-02",
    ]
    valid_df = seller_files.get_valid_lines(
        check_file_lines(spark, r1=first_file, r2=second_file)
    )
    assert collect_sorted(seller_files.deduplicate_sales(valid_df)) == [
        (day(0), "a", None, None),
        (day(1), "a", "Toys", 3),
    ]
