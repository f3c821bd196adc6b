"""Inputs that are large, late or oddly shaped are neither dropped nor accepted by mistake."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchform.functions.pages import is_json, quote_numbers, unescape_payload
from matchform.sources.sinks import default_warehouse
from matchform.streaming.sink import run_stream, stream_table


@pytest.mark.parametrize("text, valid", [
    ("[1] x", False), ('{"a":1,"a":2}', True), ("1],[2", False), ("", False), ("[1,]", False), ('{"a":[1', False),
    ("{}", True), ("[]", True), ('{"v":null}', True), ("1,2", False),
])
def test_only_single_json_values_are_valid(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_json("t")).first()[0] is valid


def test_a_payload_of_25_million_characters_is_decoded(spark):
    item = r"\x7B\x22a\x22:1\x7D,"
    page = spark.range(1).select(F.concat(F.lit(r"\x5B"), F.repeat(F.lit(item), 3_200_000), F.lit(r"1\x5D")).alias("p"))
    text = page.select(unescape_payload("p").alias("t"))
    row = text.select(F.length("t"), is_json("t")).first()
    assert tuple(row) == (3_200_000 * 8 + 3, True)


@pytest.mark.parametrize("text, quoted", [
    ('{"a": 2.50, "b":[10.0,-1e3]}', '{"a": "2.50", "b":["10.0","-1e3"]}'),
    (r'[{"a 1":"x \" 2, 3","b":null},7]', r'[{"a 1":"x \" 2, 3","b":null},"7"]'),
    ('[true,"é\n5",""]', '[true,"é\n5",""]'), ("", ""),
])
def test_numbers_outside_strings_are_quoted(spark, text, quoted):
    assert spark.createDataFrame([(text,)], "t string").select(quote_numbers("t")).first()[0] == quoted


def test_numbers_after_a_very_long_string_are_quoted(spark):
    text = F.concat(F.lit('["'), F.repeat(F.lit(r'1 \" '), 1_000_000), F.lit('",2.50]'))
    assert spark.range(1).select(F.right(quote_numbers(text), F.lit(8))).first()[0] == ',"2.50"]'


def test_a_late_file_with_an_old_date_is_streamed(spark, tmp_path):
    table, seen = tmp_path / "appearances.parquet", tmp_path / "seen"
    spark.range(3).coalesce(1).write.parquet(str(table))
    run = lambda: run_stream(stream_table(spark, str(tmp_path), "appearances"),
                             lambda batch, _: batch.write.mode("append").parquet(str(seen)), str(tmp_path / "checkpoint"))
    run()
    before = set(os.listdir(table))
    spark.range(10, 12).coalesce(1).write.mode("append").parquet(str(table))
    old = (dt.datetime.now() - dt.timedelta(days=30)).timestamp()
    for name in set(os.listdir(table)) - before:
        os.utime(table / name, (old, old))
    run()
    assert spark.read.parquet(str(seen)).count() == 5


def test_the_warehouse_of_a_remote_folder_is_the_same_from_anywhere(spark, tmp_path, monkeypatch):
    first = default_warehouse(spark, "s3a://bucket/xg")
    monkeypatch.chdir(tmp_path)
    assert default_warehouse(spark, "s3a://bucket/xg") == first
