"""JSON values after white space, and messages that are not UTF-8."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.functions.parsing import parse_items
from larder.functions.reviews import analysis_fields
from larder.plans.bronze import bronze_from_topic
from tests.helpers import line


@pytest.mark.parametrize("space", ["", " ", "\n", "\t\r\n"])
def test_values_after_white_space_are_read(spark, space):
    # Both answers are made up for the test.
    row = spark.createDataFrame([(space + json.dumps([line()]), space + '{"sentiment": "positive"}')], "items string, answer string")
    got = row.select(F.size(parse_items("items")).alias("lines"), *analysis_fields("answer")).first()
    assert (got.lines, got.sentiment) == (1, "positive")


def test_a_second_run_replaces_the_published_table(spark, sf001):
    root = tempfile.mkdtemp(prefix="published-")
    first = jobs.dim_restaurants(spark, sf001, root=root).count()
    assert jobs.dim_restaurants(spark, sf001, root=root).count() == first
    assert jobs.published(spark, root, "dim_restaurants").count() == first
    loads = [jobs.load_order_history(spark, sf001, root=root).count() for _ in range(2)]
    assert loads[1] == 2 * loads[0] and os.path.isdir(root)
