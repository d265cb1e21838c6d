"""Laws the operators keep, checked on generated inputs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tankwatch.functions.names import normalize_name
from tankwatch.operators.ordering import natural_sort, with_ordinal
from tankwatch.operators.readings import latest_readings
from tankwatch.schemas import TANK_KEY

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
NAME_CHARS = st.sampled_from(list("aZé0129 \t-"))


def python_norm(text):
    words = re.findall(r"[^ \t\n\r\f\v]+", text)
    return " ".join(w[0].upper() + w[1:].lower() if len(w) > 2 else w for w in words)


def python_natural_key(name):
    key = []
    for run in re.findall(r"[0-9]+|[^0-9]+", name):
        if run[0].isdigit() and run[0] in "0123456789":
            significant = run.lstrip("0")
            key.append((0, len(significant), significant, len(run), ""))
        else:
            key.append((1, 0, "", 0, run))
    return key


@SETTINGS
@given(st.lists(st.text(NAME_CHARS, max_size=12), min_size=1, max_size=20))
def test_normalize_is_idempotent_and_matches_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = [r[0] for r in df.select(normalize_name("n")).collect()]
    twice = [r[0] for r in df.select(normalize_name(normalize_name("n"))).collect()]
    assert once == [python_norm(n) for n in names]
    assert twice == once


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("ab 0123")), max_size=8)), min_size=1, max_size=25))
def test_natural_sort_matches_rule(spark, names):
    rows = [(i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "site_id long, name string")
    got = [r.site_id for r in natural_sort(df, "name", "site_id").orderBy("ordinal").collect()]
    present = sorted((r for r in rows if r[1] is not None), key=lambda r: (python_natural_key(r[1]), r[0]))
    missing = [r for r in rows if r[1] is None]
    assert got == [r[0] for r in present + missing]


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=1, max_size=60, unique=True), st.integers(1, 7))
def test_ordinals_are_dense_and_independent_of_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    out = {r.v: r.ordinal for r in with_ordinal(df, ["v"], num_partitions=parts).collect()}
    assert out == {v: i for i, v in enumerate(sorted(values))}


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 4), st.integers(0, 9)), min_size=1, max_size=40))
def test_latest_readings_equals_join_on_maximum(spark, rows):
    df = spark.createDataFrame(
        [(s, i, 100, m, float(v)) for s, i, m, v in rows],
        "site_id long, storage_id int, storage_type_id int, minute int, gross_volume double",
    ).withColumn("last_updated", F.make_timestamp_ntz(F.lit(2026), F.lit(3), F.lit(14), F.lit(0), F.col("minute"), F.lit(0)))
    newest = df.groupBy(*TANK_KEY).agg(F.max("last_updated").alias("last_updated"))
    expected = df.join(newest, [*TANK_KEY, "last_updated"], "left_semi")
    got = latest_readings(df)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from([None, 1, 1, 1, 1, 2, 3]), st.integers(0, 1000)), min_size=1, max_size=80, unique_by=lambda t: t[1]),
    st.integers(1, 6),
)
def test_numbering_within_groups_spreads_a_hot_group(spark, rows, parts):
    from tankwatch.operators.ordering import number_within

    df = spark.createDataFrame(rows, "g long, v int").repartition(parts)
    got = {(r.g, r.v): r.ordinal for r in number_within(df, ["g"], ["v"]).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g)):
            expected[(g, v)] = i
    assert got == expected


def test_order_by_site_positions(spark):
    import os

    from tankwatch import jobs
    from tests.conftest import data_dir

    rows = jobs.order_by_site(spark, os.path.join(data_dir(), "sf0.01")).collect()
    ordered = sorted(rows, key=lambda r: r.ordinal)
    assert [r.ordinal for r in ordered] == list(range(len(rows)))
    keys = [(-1 if r.site_id is None else r.site_id) for r in ordered]
    assert keys == sorted(keys)
