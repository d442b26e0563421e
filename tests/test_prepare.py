"""Preparation operators: encoding, CSV round trip, nesting, sampling, numbering and menus."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators.nesting import dense_index
from larder.schemas import ORDER_HISTORY
from larder.session import work_root
from larder.sources.csv import csv_export, csv_scan
from tests.helpers import history_df, line, order, rows


def test_csv_round_trip_keeps_quotes_nulls_and_empty_strings(spark):
    # made up for the test: doubled quotes, commas, a line break, an empty string and the literal None
    hist = history_df(spark, [order(order_id='q"1', order_type="dine, in", payment_method="", order_status="None",
                                    customer_id=None, items='[{"name": "Naan \\"special\\"\\nline"}]'),
                              order(order_id="z", timestamp=None, total_amount=0.1 + 0.2)])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_export(hist, path, "timestamp")
    back = csv_scan(spark, path, ORDER_HISTORY)
    assert rows(back) == rows(hist)


def test_dense_index_numbers_rows_in_order(spark):
    work_root(spark)
    df = spark.range(0, 500, 1, 7).select((F.col("id") * 7 % 500).cast("string").alias("k"))
    got = dense_index(df, [F.col("k")]).collect()
    ordered = sorted(r.k for r in got)
    assert sorted((r.n, r.k) for r in got) == list(enumerate(ordered))
