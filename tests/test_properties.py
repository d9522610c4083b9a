"""Properties over generated lines: deduplication, classification, sums, joins."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import cleaning, reports, rfm, tiers
from tillroll.plans import preparation

SCHEMA = ("invoice_no string, stock_code string, description string, quantity bigint, invoice_date string, "
          "unit_price double, customer_id string, region string")

codes = st.sampled_from(["A", "B", "post", "POST", "m", None])
line = st.tuples(
    st.sampled_from(["1", "2", "C3", None]), codes, st.sampled_from(["MUG", "BOWL", "", None]),
    st.one_of(st.none(), st.integers(-5, 50)),
    st.one_of(st.none(), st.builds(lambda d, m, h: f"{d}/{m}/2023 {h}:05", st.integers(1, 28), st.integers(1, 12),
                                   st.integers(0, 23))),
    st.one_of(st.none(), st.sampled_from([0.0, 0.25, 1.5, 2.75, -1.0, float("nan")])),
    st.sampled_from(["1", "2", "3", None]), st.sampled_from(["France", " Germany", "United Kingdom", None]),
)
lines = st.lists(line, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=lines)
def test_dedup_is_idempotent(spark, rows):
    df = preparation.ingest(spark.createDataFrame(rows, SCHEMA))
    once = cleaning.dedup_rows(df)
    assert sorted(map(tuple, cleaning.dedup_rows(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


@SETTINGS
@given(rows=lines)
def test_transaction_types_partition_rows(spark, rows):
    df = preparation.classify(spark.createDataFrame(rows, SCHEMA))
    counts = {r[0]: r[1] for r in df.groupBy("transaction_type").count().collect()}
    assert set(counts) <= {"ventas", "devoluciones", "otros"}
    assert sum(counts.values()) == len(rows)


@SETTINGS
@given(rows=lines)
def test_monthly_sums_add_up_to_dated_total(spark, rows):
    df = preparation.ingest(spark.createDataFrame(rows, SCHEMA))
    months = sum(r["total_cost"] for r in reports.monthly_revenue(df).collect())
    dated = df.where(F.col("month").isNotNull()).agg(F.coalesce(F.sum("total_cost"), F.lit(0.0))).first()[0]
    assert abs(months - dated) < 1e-9


@SETTINGS
@given(rows=lines)
def test_attaching_tiers_never_adds_lines(spark, rows):
    df = preparation.classify(preparation.ingest(spark.createDataFrame(rows, SCHEMA)))
    features = rfm.rfm_table(df).fillna(0)
    labelled = tiers.name_tiers(tiers.assign_nearest(features, [(0, [0, 0, 0]), (1, [100, 10, 100])]))
    assert tiers.attach_segments(df, labelled).count() <= df.count()


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    from tests.conftest import same_rows
    from tillroll.sources.tables import invoice_lines

    raw = invoice_lines(spark, f"{data_root}/sf0.001")

    def run(parts: int):
        prepared = preparation.prepare(raw.repartition(parts)).cache()
        out = {
            "prepared": prepared,
            "monthly": reports.monthly_revenue(prepared),
            "prices": reports.region_price_distribution(prepared),
            "rfm": rfm.rfm_table(prepared),
            "rejects": preparation.rejects(raw.repartition(parts)),
        }
        return {k: [tuple(r) for r in v.collect()] for k, v in out.items()}

    one, many = run(1), run(7)
    for key in one:
        assert same_rows(one[key], many[key]) is None, key
