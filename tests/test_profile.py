from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidemark.operators import profile
from tidemark.plans import jobs


def test_first_k_per_group_is_exact(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), p) for p in rnd.sample(range(10_000), 2_000)]
    df = spark.createDataFrame(rows, "g string, p long").repartition(7)
    got = sorted(tuple(r) for r in profile.first_k_per_group(df, "g", "p", 5).collect())
    want = sorted((g, p) for g in "abc" for p in sorted(p for gg, p in rows if gg == g)[:5])
    assert got == want


def test_sample_rows_equal_the_stored_rows(spark, data_dir):
    rows = jobs.raw_rows(spark, f"{data_dir}/sf0.001")
    sample = profile.sample(rows)
    per_file = sample.groupBy("file_name").count().collect()
    assert all(r["count"] == 5 for r in per_file)
    assert sample.exceptAll(rows).count() == 0


def test_precision_counts_only_extra_decimals(spark):
    # Made-up amounts covering the shapes that matter.
    vals = [(1234.567,), (0.004,), (1234.5,), (12.0,), (float("nan"),), (float("inf"),), (None,), (1e-17,)]
    df = spark.createDataFrame(vals, "amount double").withColumn("file_name", F.lit("f"))
    r = profile.precision(df).collect()[0]
    assert (r.n_checked, r.n_over_precision) == (5, 3)


def test_approximate_counts_stay_within_bounds(spark, data_dir):
    rows = jobs.raw_rows(spark, f"{data_dir}/sf0.01")
    exact = {(r.file_name, r.column_name, r.value): r.n for r in profile.value_counts(rows).collect()}
    totals = {r.file_name: r["count"] for r in rows.groupBy("file_name").count().collect()}
    approx = {(r.file_name, r.column_name, r.value): r.n_approx for r in profile.value_counts_approx(rows).collect()}
    for k, n in exact.items():
        if n >= 0.01 * totals[k[0]]:
            assert k in approx
        if n < 0.005 * totals[k[0]]:
            assert k not in approx
    for k, n in approx.items():
        assert abs(n - exact[k]) <= 0.001 * totals[k[0]]
    vol = {r.file_name: r for r in profile.volume(rows).collect()}
    for r in profile.volume_approx(rows).collect():
        assert abs(r.n_customers_approx - vol[r.file_name].n_customers) <= 0.05 * max(1, vol[r.file_name].n_customers)


def test_schema_lists_raw_columns_in_order(spark, data_dir):
    got = [tuple(r) for r in jobs.profile_schema(spark, f"{data_dir}/sf0.001").orderBy("position").collect()]
    assert got[0] == (1, "id_cliente", "string") and got[5] == (6, "amount", "double") and len(got) == 8


def test_no_section_sorts_all_rows_to_group_them(spark, data_dir):
    rows = jobs.raw_rows(spark, f"{data_dir}/sf0.001")
    for section in (profile.formats, profile.drilldown):
        plan = section(rows)._jdf.queryExecution().sparkPlan().toString()
        # The last operators of a plan are nearest to the stored rows.
        assert re.findall(r"(\w+Aggregate)\(", plan)[-1] == "HashAggregate", section.__name__


def test_sections_with_repeated_and_missing_values(spark):
    # Made-up rows: file a starts with customer x, and file b with no customer.
    values = [("a", 1, "y", "2025-01-02", "In"), ("a", 0, "x", "03/01/2025", None), ("a", 2, "x", "03/01/2025", "In"), ("a", 3, "x", None, "in"), ("b", 0, None, "2025-1-2", "In")]
    rows = spark.createDataFrame(values, "file_name string, row_pos long, id_cliente string, date string, type string")
    rows = rows.selectExpr("*", "'p' as product", "cast(null as string) as fund", "1.0D as amount", "'d' as description", "'c' as commercial_name")
    assert sorted(map(tuple, profile.formats(rows).collect())) == [
        ("a", "dd/mm/yyyy", 2, "03/01/2025"), ("a", "otro", 1, None), ("a", "yyyy-mm-dd", 1, "2025-01-02"), ("b", "otro", 1, "2025-1-2"),
    ]
    types = profile.value_counts(rows).where("column_name = 'type'").collect()
    assert [tuple(r) for r in types] == [("a", "type", '"In"', 2), ("a", "type", None, 1), ("a", "type", '"in"', 1), ("b", "type", '"In"', 1)]
    assert [(r.file_name, r.row_pos) for r in profile.drilldown(rows).collect()] == [("a", 0), ("a", 2), ("a", 3)]
