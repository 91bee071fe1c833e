"""Golden case and properties of the flagship stages."""

from decimal import Decimal

from pyspark.sql import functions as F

from filingframe.operators import filings as fl
from filingframe.operators.industries import IndustryClassifier, code_map, industry_ranges
from filingframe.operators.metrics import industry_totals
from filingframe.plans.model import FilingModel
from filingframe.sources.tables import FilingTables

SUB = "quarter string, adsh string, cik bigint, sic string, form string, prevrpt int, filed int"
NUM = ("quarter string, adsh string, tag string, version string, ddate int, qtrs int, uom string, "
       "segments string, coreg string, value decimal(28,4)")
# A small range file for the golden case.
RANGES = ["Technology:", "3570-3579", "", "Healthcare:", "2830-2839", "",
          "Retail, Wholesale & Consumer Services:", "5000-5999"]


def golden(spark):
    # Made-up filings and facts for the test: each row exercises one filter,
    # tie or restatement rule of the flagship job.
    sub = spark.createDataFrame([
        ("2020_Q1", "a1", 1, "3571", "10-K", 0, 20200215),
        ("2021_Q1", "a2", 1, "2834", "10-K", 0, 20210215),
        ("2020_Q1", "b1", 2, "5411", "10-K", 0, 20200301),
        ("2021_Q1", "b2", 2, None, "10-K", 0, 20210301),
        ("2020_Q1", "c1", 3, "6021", "10-K", 1, 20200220),
        ("2020_Q2", "c2", 3, "6021", "10-K/A", 0, 20200520),
        ("2020_Q2", "d1", 4, "1000", "10-K", 0, 20200410),
        ("2020_Q2", "d2", 4, "1000", "10-K", 0, 20200410),
        ("2020_Q2", "e1", 5, "3579", "10-K", 0, 20200415),
        ("2020_Q2", "f1", 6, "3570", "10-K", 0, 20200416)], SUB)
    g = "us-gaap/2019"
    rows = [
        ("2020_Q1", "a1", "Assets", g, 20191231, 0, "USD", None, None, 100),
        ("2020_Q1", "a1", "NetIncomeLoss", g, 20191231, 4, "USD", None, None, 10),
        ("2021_Q1", "a2", "Assets", "us-gaap/2020", 20191231, 0, "USD", None, None, 110),
        ("2021_Q1", "a2", "Assets", "us-gaap/2020", 20201231, 0, "USD", None, None, 120),
        ("2020_Q1", "b1", "StockholdersEquity", g, 20191231, 0, "USD", None, None, 50),
        ("2020_Q1", "b1", "StockholdersEquity", g, 20190630, 0, "USD", None, None, 40),
        ("2021_Q1", "b2", "StockholdersEquity", "us-gaap/2020", 20191231, 0, "USD", None, None, 55),
        ("2020_Q1", "c1", "Assets", g, 20191231, 0, "USD", None, None, 900),
        ("2020_Q2", "c2", "Assets", g, 20191231, 0, "USD", None, None, 901),
        ("2020_Q2", "d1", "Assets", g, 20191231, 0, "USD", None, None, 7),
        ("2020_Q2", "d2", "Assets", g, 20191231, 0, "USD", None, None, 6),
        ("2020_Q2", "e1", "NetIncomeLoss", g, 20191231, 4, "USD", None, None, -2.5),
        ("2020_Q2", "f1", "NetIncomeLoss", g, 20191231, 4, "USD", None, None, 1),
        ("2020_Q2", "e1", "Assets", "ifrs/2019", 20191231, 0, "USD", None, None, 1001),
        ("2020_Q2", "e1", "Assets", g, 20191231, 0, "USD", None, None, None),
        ("2020_Q2", "e1", "Assets", g, 20191231, 0, "USD", "Segment=A", None, 1003),
        ("2020_Q2", "e1", "Assets", g, 20191231, 0, "USD", None, "SubCo", 1004),
        ("2020_Q2", "e1", "Assets", g, 20191231, 0, "EUR", None, None, 1005),
        ("2020_Q2", "e1", "NetIncomeLoss", g, 20190930, 1, "USD", None, None, 1006),
        ("2020_Q1", "a1", "StockRepurchasedDuringPeriodValue", g, 20191231, 4, "USD", None, None, 3),
        ("2020_Q1", "e1", "Assets", g, 20191231, 0, "USD", None, None, 1008),
    ]
    num = spark.createDataFrame(
        [r[:-1] + (None if r[-1] is None else Decimal(str(r[-1])),) for r in rows], NUM)
    lines = spark.createDataFrame(list(enumerate(RANGES, 1)), "line_no int, line string")
    return FilingModel(num, sub, lines)


def test_golden_industry_totals(spark):
    m = golden(spark)
    got = sorted((r.year, r.industry, r.value, r.metric) for r in industry_totals(m.labelled()).collect())
    assert got == sorted([
        ("2019", "Technology", Decimal("8.5000"), "profits"),
        ("2019", "Healthcare", Decimal("110.0000"), "assets"),
        ("2019", "Other", Decimal("6.0000"), "assets"),
        ("2020", "Healthcare", Decimal("120.0000"), "assets"),
        ("2019", "Retail, Wholesale & Consumer Services", Decimal("90.0000"), "stockholders_equity")])


def test_golden_stage_sizes(spark):
    m = golden(spark)
    assert fl.clean_facts(m.num).count() == 15
    assert fl.clean_facts(m.num, m.tags).count() == 14
    assert m.clean_filings().count() == 7
    assert m.joined().count() == 10
    assert m.latest().count() == 8


def test_latest_ignores_order_and_repeats(spark, sf001):
    m = FilingModel.from_tables(FilingTables.from_folder(spark, sf001))
    joined = m.joined()
    shuffled = joined.unionByName(joined).orderBy(F.rand(7))
    a = fl.latest_facts(joined)
    b = fl.latest_facts(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.select("cik", "tag", "ddate").distinct().count()
    twice = fl.latest_facts(a.withColumn("quarter", F.lit("x")))
    assert twice.exceptAll(a).count() == 0


def test_classifier_matches_brute_force(spark, odd):
    lines = FilingTables.from_folder(spark, odd).industry_lines
    ranges = [tuple(r) for r in industry_ranges(lines).collect()]
    got = {r.code: (r.industry, r.priority) for r in code_map(spark, IndustryClassifier.from_lines(lines)).collect()}
    assert len(got) == 10000
    for code in range(10000):
        holding = sorted((p, ind) for p, ind, lo, hi in ranges if lo <= code <= hi)
        want = (holding[0][1], holding[0][0]) if holding else ("Other", None)
        assert got[code] == want, code


def test_wide_range_file_uses_the_range_join(spark):
    # Made-up range file whose expansion would be too wide to broadcast.
    lines = spark.createDataFrame([(1, "Huge:"), (2, "0-2000000000"), (3, "Small:"), (4, "5-6")],
                                  "line_no int, line string")
    clf = IndustryClassifier.from_lines(lines)
    assert not clf.broadcastable
    codes = spark.createDataFrame([(5,), (None,), (2000000001,)], "sic int")
    got = sorted((r.sic or -1, r.industry) for r in clf.classify(codes, "sic").collect())
    assert got == [(-1, None), (5, "Huge"), (2000000001, "Other")]


def test_totals_equal_latest_sums(spark, sf001):
    m = FilingModel.from_tables(FilingTables.from_folder(spark, sf001))
    totals = industry_totals(m.labelled()).groupBy("metric").agg(F.sum("value").alias("v"))
    latest = m.latest().groupBy("tag").agg(F.sum("value").alias("v"))
    t = {r.metric: r.v for r in totals.collect()}
    tag_sum = {r.tag: r.v for r in latest.collect()}
    for metric, tag in m.catalogue.items():
        assert t.get(metric) == tag_sum.get(tag)


def test_exact_median_against_brute_force(spark):
    import random
    import statistics

    from filingframe.operators.companies import exact_median

    rng = random.Random(11)
    rows = []
    for g, size in (("tiny", 1), ("pair", 2), ("ties", 500), ("big", 30001)):
        for i in range(size):
            v = 7.0 if g == "ties" and i % 3 else rng.gauss(0, 1000)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=1000).collect()}
    for g in ("tiny", "pair", "ties", "big"):
        want = statistics.median([v for k, v in rows if k == g])
        assert abs(got[g] - want) <= 1e-9 * max(1.0, abs(want)), g
