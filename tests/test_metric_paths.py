"""The names of metric paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.functions.columns import sanitize_path


def test_path_names_replace_each_other_character_once(spark):
    names = ["Mug_1-a", "a b.c/d", "Ærø Vase", "\U0001f600x", "", "\x00\t~", None]
    got = spark.createDataFrame([(n,) for n in names], "name string").select(
        sanitize_path("name"), sanitize_path("name", "."), F.regexp_replace("name", r"[^A-Za-z0-9_\-]", "_")).collect()
    assert [r[0] for r in got] == ["Mug_1-a", "a_b_c_d", "_r__Vase", "_x", "", "___", None] == [r[2] for r in got]
    assert got[1][1] == "a_b.c_d"
