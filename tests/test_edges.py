"""Edge cases with literal expected values, on small inputs built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import listing_rows
from medallion_spark.operators import quality as Q
from medallion_spark.operators.cleaning import keep_positive, recode_layout
from medallion_spark.plans import reports as R
from medallion_spark.plans.listings import build_gold, clean_listings
from medallion_spark.sources import feed as FD


def test_keep_positive_keeps_only_positive(spark):
    df = listing_rows(spark, [{"price_usd": -1}, {"price_usd": 0}, {"price_usd": "0.01"}])
    assert [r.price_usd for r in keep_positive(df).collect()] == [Decimal("0.01")]


def test_recode_layout_exact_match_only(spark):
    df = listing_rows(spark, [{"layout": "adjacent_seperated"}, {"layout": "Adjacent_seperated"},
                              {"layout": None}, {"layout": "adjacent_seperated "}])
    got = [r.layout for r in recode_layout(df).collect()]
    assert got == ["adjacent_separated", "Adjacent_seperated", None, "adjacent_seperated "]


def test_two_spellings_of_layout_give_one_dimension_row(spark):
    df = listing_rows(spark, [{"layout": "adjacent_seperated"}, {"layout": "adjacent_separated"}])
    gold = build_gold(clean_listings(df))
    assert gold.dim_property.count() == 1
    assert gold.fact_listing.select("property_dim_id").distinct().count() == 1


def test_null_dimension_attributes_match_null_safely(spark):
    df = listing_rows(spark, [{}, {}])
    gold = build_gold(clean_listings(df))
    assert gold.dim_property.count() == 1
    assert gold.dim_location.count() == 1
    fact = gold.fact_listing.collect()
    assert len(fact) == 2 and {r.property_dim_id for r in fact} == {1} and {r.location_dim_id for r in fact} == {1}


def test_dense_keys_independent_of_partitioning(spark):
    rows = [{"region": f"r{i % 7}", "district": f"d{i % 5}"} for i in range(60)]
    df = listing_rows(spark, rows)
    a = build_gold(df.repartition(1)).dim_location
    b = build_gold(df.repartition(7)).dim_location
    assert sorted(a.collect()) == sorted(b.collect())
    ids = [r.location_dim_id for r in a.collect()]
    assert sorted(ids) == list(range(1, 36))


def test_region_ranking_medians_round_half_even_and_ranks_tie(spark):
    rows = ([{"region": "A", "price_usd": p} for p in (2, 3)]
            + [{"region": "B", "price_usd": p} for p in (3, 4)]
            + [{"region": "C", "price_usd": 1}, {"region": "C", "price_usd": 1}, {"region": "C", "price_usd": 1}])
    out = {r.region: r for r in R.region_ranking(listing_rows(spark, rows)).collect()}
    assert out["A"].median == 2 and out["B"].median == 4
    assert out["C"].rank == 1 and out["A"].rank == 2 and out["B"].rank == 2


def test_ranks_one_one_three(spark):
    rows = [{"region": "A"}] * 3 + [{"region": "B"}] * 3 + [{"region": "C"}]
    out = {r.region: r.rank for r in R.region_ranking(listing_rows(spark, rows)).collect()}
    assert out == {"A": 1, "B": 1, "C": 3}


def test_median_ignores_nulls_and_interpolates(spark):
    rows = [{"district": "X", "price_per_sqr": v} for v in ("1.01", "1.02", None)]
    out = R.district_unit_price_medians(listing_rows(spark, rows), more_than=0).collect()
    assert out[0].median_usd_per_sqr == 1.015 and out[0].listings == 3


def test_minimum_group_size_is_strict_and_null_median_ordering(spark):
    rows = ([{"district": "Hundred", "price_per_sqr": 5}] * 100
            + [{"district": "HundredOne", "price_per_sqr": 5}] * 101
            + [{"district": "Nulls", "price_per_sqr": None}] * 101
            + [{"district": "Cheap", "price_per_sqr": 1}] * 101)
    df = listing_rows(spark, rows)
    top = [r.district for r in R.most_expensive_districts(df).collect()]
    low = [r.district for r in R.cheapest_districts(df).collect()]
    assert top == ["Nulls", "HundredOne", "Cheap"]
    assert low == ["Cheap", "HundredOne", "Nulls"]


def test_region_category_against_mean_of_medians(spark):
    rows = [{"region": r, "price_per_sqr": v} for r, v in (("a", 10), ("b", 20), ("c", 30), ("d", None))]
    out = {r.region: r for r in R.region_price_category(listing_rows(spark, rows)).collect()}
    assert out["a"].average_price == 20.0
    assert [k for k, r in sorted(out.items()) if r.price_per_sqr_category == "Above Average"] == ["c"]


def test_sale_rent_share_rounds_each_share_half_up(spark):
    rows = ([{"region": "R", "listing_type": "Sale"}] * 5 + [{"region": "R", "listing_type": "Rent"}] * 3
            + [{"region": "R", "listing_type": None}])
    out = R.sale_rent_share(listing_rows(spark, rows)).collect()
    assert [(r.sales_percentage, r.rent_percentage) for r in out] == [("63%", "38%")]


def test_sale_rent_share_null_region_does_not_match_itself(spark):
    rows = [{"region": None, "listing_type": "Sale"}, {"region": None, "listing_type": "Rent"}]
    out = sorted((r.sales_percentage, r.rent_percentage) for r in R.sale_rent_share(listing_rows(spark, rows)).collect())
    assert out == [("0%", "100%"), ("100%", "0%")]


def test_price_step_formats_change(spark):
    rows = [{"region": "T", "rooms": k, "price_usd": p} for k, p in ((1, 160), (3, 183), (None, 183))]
    out = R.price_step_by_rooms(listing_rows(spark, rows), region="T").collect()
    got = {r.rooms: r.percentage_increase for r in out}
    assert got == {1: "%", 3: "14.38%", None: "0.00%"}


def test_price_step_recorded_sequence(spark):
    medians = [53125, 77500, 115000, 148000, 185000, 250000]
    rows = [{"region": "T", "rooms": i + 1, "price_usd": p} for i, p in enumerate(medians)]
    out = sorted(R.price_step_by_rooms(listing_rows(spark, rows), region="T").collect(), key=lambda r: r.rooms)
    assert [r.percentage_increase for r in out] == ["%", "45.88%", "48.39%", "28.70%", "25.00%", "35.14%"]


@pytest.mark.parametrize("buckets", [2, 16, None])
def test_quartiles_match_brute_force_with_a_hot_group(spark, buckets):
    import random

    import numpy as np

    from medallion_spark.functions.quantiles import grouped_quantiles

    rng = random.Random(7)
    rows = [("hot", Decimal(rng.randint(1, 5000)) / 100) for _ in range(3000)]
    rows += [(f"g{i % 9}", Decimal(rng.randint(1, 900)) / 100) for i in range(900)]
    rows += [("g1", None), (None, Decimal("3.50")), (None, Decimal("1.25")), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    qs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "lo": 0.0, "hi": 1.0}
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", qs, count="n", buckets=buckets).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        present = [float(v) for v in vals if v is not None]
        assert got[g].n == len(vals)
        for name, q in qs.items():
            want = float(np.quantile(present, q, method="linear")) if present else None
            have = getattr(got[g], name)
            assert (have is None and want is None) or abs(have - want) < 1e-9, (g, name, have, want)


def test_conversion_rules(spark):
    # Made-up raw feed fields for the test.
    raw = [("2.675", "t", "3", "2025-03-01", "Sale"), ("9.995", "True", "3.0", "2025-02-30", "Daily"),
           ("2.50", "1", " 12 ", "31.07.2025", "Rent"), (None, "on", "45 000", None, None),
           ("", "maybe", "", "", "")]
    df = spark.createDataFrame(raw, "ceiling_height string, furnished string, rooms string, date_scraped string, listing_type string")
    from medallion_spark.functions.conversions import convert
    from pyspark.sql import types as T
    cols = []
    for name, t, lim in (("ceiling_height", T.DecimalType(3, 2), None), ("furnished", T.BooleanType(), None),
                         ("rooms", T.IntegerType(), None), ("date_scraped", T.DateType(), None),
                         ("listing_type", T.StringType(), 4)):
        typed, bad = convert(F.col(name), t, lim)
        cols += [typed.alias(name), bad.alias(f"bad_{name}")]
    out = df.select(*cols).collect()
    assert out[0].ceiling_height == Decimal("2.68") and out[0].furnished is True and out[0].rooms == 3
    assert out[1].bad_ceiling_height and out[1].furnished is True and out[1].bad_rooms
    assert out[1].bad_date_scraped and out[1].bad_listing_type
    assert out[2].furnished is True and out[2].rooms == 12 and out[2].bad_date_scraped
    assert out[3].furnished is True and out[3].bad_rooms and not out[3].bad_ceiling_height
    assert out[4].bad_ceiling_height and out[4].bad_furnished and out[4].bad_rooms and out[4].bad_date_scraped
    assert not out[4].bad_listing_type and out[4].listing_type == ""


def _status(df):
    return [(r.check, r.observed, r.status) for r in df.collect()]


def test_check_not_empty_fails_on_no_rows(spark):
    assert _status(Q.check_not_empty(spark.createDataFrame([], "x int"))) == [("not_empty", 0, "FAIL")]


def test_duplicates_warn_and_primary_key_fails(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "listing_id string")
    assert _status(Q.check_duplicates(df)) == [("duplicate_ids", 2, "WARN")]
    assert Q.check_primary_key(df).collect()[0].status == "FAIL"


def test_positive_and_non_negative_counts(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "v int")
    assert Q.check_positive(df, "v").collect()[0].observed == 2
    assert Q.check_non_negative(df, "v").collect()[0].observed == 1


def test_year_range_inclusive(spark):
    df = spark.createDataFrame([(1899,), (1900,), (2027,), (2028,), (None,)], "y int")
    assert Q.check_year_range(df, "y", 1900, dt.date(2026, 6, 1)).collect()[0].observed == 2


@pytest.mark.parametrize("fact_rows,status", [(9, "FAIL"), (10, "PASS"), (11, "FAIL")])
def test_row_count_reconciliation(spark, fact_rows, status):
    silver = spark.range(10)
    assert Q.check_row_counts(silver, spark.range(fact_rows)).collect()[0].status == status


@pytest.mark.parametrize("dim,fact,status", [(5, 10, "PASS"), (6, 10, "FAIL"), (0, 0, "FAIL")])
def test_dimension_ratio(spark, dim, fact, status):
    row = Q.check_dimension_ratio(spark.range(dim), spark.range(fact)).collect()[0]
    assert row.status == status


def test_constraint_checks_fail_on_damage(spark):
    nulls = spark.createDataFrame([(None,), (Decimal(1),)], "price_usd decimal(12,2)")
    assert Q.check_not_null(nulls, ["price_usd"]).collect()[0].status == "FAIL"
    pairs = spark.createDataFrame([("A", None), ("A", None)], "region string, district string")
    assert Q.check_natural_key(pairs, ["region", "district"], "nk").collect()[0].status == "FAIL"
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    row = Q.check_foreign_key(child, parent, "k", "fk").collect()[0]
    assert (row.observed, row.baseline, row.status) == (1, 3, "FAIL")


def test_enforce_reports_all_then_raises(spark):
    report = Q.quality_report({"x": [Q.check_not_empty(spark.range(0)), Q.check_not_empty(spark.range(0), "again")]})
    with pytest.raises(Q.QualityError) as err:
        Q.enforce(report)
    assert len(err.value.failures) == 2


def test_quarantine_lists_failing_fields_once(spark):
    # Made-up feed lines: line 2 is delivered twice.
    base = {c: None for c in FD.C.LISTING_COLUMNS}
    good = dict(base, listing_id="1", price_usd="10", rooms="2")
    bad = dict(base, listing_id="2", price_usd="45 000", rooms="3.0")
    rows = [(1, 1, *good.values()), (1, 2, *bad.values()), (1, 2, *bad.values())]
    schema = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in FD.C.LISTING_COLUMNS)
    feed = spark.createDataFrame(rows, schema)
    q = sorted((r.line_no, r.column_name, r.raw_value) for r in FD.quarantine(feed).collect())
    assert q == [(2, "price_usd", "45 000"), (2, "rooms", "3.0")]
    typed = {r.line_no: r.bad_columns for r in FD.conform_types(feed).collect()}
    assert typed[1] == [] and typed[2] == ["price_usd", "rooms"]


def test_bucketed_medians_on_skewed_listings_match_brute_force(spark, sf001):
    import numpy as np

    from medallion_spark.functions.quantiles import grouped_quantiles
    from medallion_spark.plans.listings import clean_listings
    from medallion_spark.sources.tables import read_listings

    sales = clean_listings(read_listings(spark, sf001)).where(F.col("listing_type") == "Sale")
    # Skew made for the test: 88 of every 100 listings move into one region.
    skewed = sales.withColumn("region", F.when(F.pmod(F.xxhash64("listing_id"), F.lit(100)) < 88,
                                               F.lit("Hot")).otherwise(F.col("region")))
    got = {r.region: r for r in grouped_quantiles(skewed, ["region"], "price_usd", {"m": 0.5, "q": 0.9},
                                                  count="n", buckets=32).collect()}
    values = {}
    for r in skewed.select("region", "price_usd").collect():
        values.setdefault(r.region, []).append(float(r.price_usd))
    assert set(got) == set(values)
    for region, vals in values.items():
        assert got[region].n == len(vals)
        assert abs(got[region].m - float(np.quantile(vals, 0.5))) < 1e-6
        assert abs(got[region].q - float(np.quantile(vals, 0.9))) < 1e-6


def test_landing_day_is_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from medallion_spark import contracts as C

    # A made-up file landing just after midnight UTC, with a line scraped 8 days earlier.
    files = spark.createDataFrame(
        [(1, dt.datetime(2025, 9, 18, 0, 30, tzinfo=dt.timezone.utc))], "file_id bigint, landed_at timestamp")
    schema = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in C.LISTING_COLUMNS)
    line = {c: None for c in C.LISTING_COLUMNS}
    line["date_scraped"] = "2025-09-10"
    feed = spark.createDataFrame([(1, 2, *line.values())], schema)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = FD.late_rows(files, feed).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.lines, row.late_lines, row.max_delay_days) == (1, 1, 8)


def test_load_status_gives_the_first_reason(spark):
    import datetime as dt

    from medallion_spark import contracts as C

    # Made-up landed files, one per rejection reason, plus a clean one and an empty one.
    landed = dt.datetime(2025, 9, 18, tzinfo=dt.timezone.utc)
    bad_header = C.FEED_HEADER.replace("rooms,total_area_m2", "total_area_m2,rooms")
    files = spark.createDataFrame(
        [(i, f"f{i}.csv", landed, 1, h) for i, h in
         [(1, bad_header), (2, C.FEED_HEADER), (3, C.FEED_HEADER), (4, C.FEED_HEADER),
          (5, C.FEED_HEADER), (6, C.FEED_HEADER), (7, C.FEED_HEADER)]],
        "file_id bigint, file_name string, landed_at timestamp, byte_size bigint, header string")
    schema = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in C.LISTING_COLUMNS)

    def line(file_id, line_no, **fields):
        v = {c: None for c in C.LISTING_COLUMNS}
        v.update(listing_id=f"{file_id}-{line_no}", price_usd="10")
        v.update(fields)
        return (file_id, line_no, *v.values())

    rows = [
        line(1, 2),
        line(2, 2, rooms="3.0", listing_id=None),
        line(3, 2, listing_id=None, price_usd=None),
        line(4, 2, price_usd=None),
        line(5, 2), line(5, 2),
        line(6, 2, listing_id=""), line(6, 3, listing_id="x"),
    ]
    feed = spark.createDataFrame(rows, schema)
    got = {r.file_id: (r.accepted, r.reason) for r in FD.file_load_status(files, feed).collect()}
    assert got == {1: (False, "header"), 2: (False, "bad_value"), 3: (False, "missing_id"),
                   4: (False, "missing_price"), 5: (False, "repeated_id"), 6: (True, None),
                   7: (True, None)}


def test_values_with_a_trailing_newline_are_violations(spark):
    from medallion_spark.functions.conversions import to_date, to_decimal, to_int

    row = spark.createDataFrame([("12\n", "1.5\n", "2025-01-01\n")], "i string, d string, t string").select(
        to_int(F.col("i"))[1], to_decimal(F.col("d"), 5, 2)[1], to_date(F.col("t"))[1]).first()
    assert tuple(row) == (True, True, True)
