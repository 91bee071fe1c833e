"""Segments, growth sources, forecasts, substitutes and successors on hand-worked rows.

All companies, filings and register entries here are made up for the tests.
"""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from filingframe.operators.companies import company_yoy_growth
from filingframe.operators.forecasts import profit_forecast
from filingframe.operators.industries import IndustryClassifier
from filingframe.operators.metrics import industry_growth_sources
from filingframe.operators.patterns import TagReports
from filingframe.operators.segments import segment_breakdown
from filingframe.operators.successors import company_successors
from filingframe.operators.tags import tag_substitutes, tag_sums
from filingframe.plans import queries

NUM = "adsh string, tag string, version string, ddate int, qtrs int, uom string, segments string, coreg string, value decimal(28,4), quarter string"
SUB = "adsh string, cik long, sic string, form string, filed int, prevrpt int, quarter string"


def facts(spark, rows):
    """Usable facts from (adsh, tag, ddate, segments, value)."""
    return spark.createDataFrame([(a, t, "us-gaap/2020", d, 4, "USD", s, None, Decimal(v), "2021_Q1") for a, t, d, s, v in rows], NUM)


def test_segment_parts_and_shares(spark):
    num = facts(spark, [
        ("f1", "Revenues", 20201231, "Axis=North;", 30), ("f2", "Revenues", 20201231, "Axis=North", 40),
        ("f1", "Revenues", 20201231, "Axis=South region", 60), ("f1", "Revenues", 20201231, "Axis=North;Product=Tea;", 9),
        ("f1", "Revenues", 20201231, "=North", 9), ("f1", "Revenues", 20201231, "Axis=", 9), ("f1", "Revenues", 20201231, "Axis=;", 9),
        ("f1", "Revenues", 20201231, "A=B=C", 9), ("f1", "Revenues", 20201231, "Axis=North;;", 9), ("f1", "Revenues", 20201231, "plain", 9),
        ("f1", "Costs", 20201231, "Axis=North", 5), ("f1", "Profit", 20201231, "Axis=North", 5)])
    sub = spark.createDataFrame([("f1", 7, "100", "10-K", 20210201, 0, "2021_Q1"), ("f2", 7, None, "10-K", 20210301, 0, "2021_Q1")], SUB)
    panel = spark.createDataFrame([(7, "Revenues", 20201231, Decimal(80)), (7, "Profit", 20201231, Decimal(0))], "cik long, tag string, ddate int, value decimal(28,4)")
    got = {(r.tag, r.axis, r.member): (r.value, r.total, r.share) for r in segment_breakdown(num, sub, panel).collect()}
    assert got == {("Revenues", "Axis", "North"): (40, 80, 0.5), ("Revenues", "Axis", "South region"): (60, 80, 0.75),
                   ("Costs", "Axis", "North"): (5, None, None), ("Profit", "Axis", "North"): (5, 0, None)}


def test_growth_sources_add_up_to_the_change(spark):
    rows = [  # cik, year, industry, value
        (1, "2019", "Food", 10), (1, "2020", "Food", 15),  # continues
        (2, "2020", "Food", 4),  # enters
        (3, "2019", "Food", 7),  # departs
        (4, "2019", "Food", 20), (4, "2020", "Toys", 21),  # switches
        (5, "2019", "Toys", 1), (5, "2019", "Food", 2), (5, "2020", "Toys", 3),  # gives up one of two industries
        (6, "2019", "Toys", 5), (6, "2020", "Toys", 5), (7, "2018", "Food", 8), (8, "201", "Food", 8)]
    labelled = spark.createDataFrame([(c, y, i, Decimal(v), "assets") for c, y, i, v in rows], "cik long, year string, industry string, value decimal(28,4), metric string")
    got = {(r.year, r.industry): tuple(r)[3:] for r in industry_growth_sources(labelled).collect()}
    assert got == {("2020", "Food"): (-20, 5, 4, -7, -22), ("2020", "Toys"): (23, 2, 0, 0, 21), ("2019", "Food"): (31, 0, 39, -8, 0)}
    assert all(change == sum(parts) for change, *parts in got.values())


def test_substitutes_count_shared_equal_and_added_dates(spark):
    rows = [(1, "Assets", 1, 5), (1, "TotalAssets", 1, 5), (2, "Assets", 1, 6), (2, "TotalAssets", 1, 7), (3, "TotalAssets", 1, 8),
            (3, "NetIncomeLoss", 1, 0), (3, "Result", 1, 0), (1, "Other", 1, 4)]
    panel = spark.createDataFrame([(c, t, d, Decimal(v)) for c, t, d, v in rows], "cik long, tag string, ddate int, value decimal(28,4)")
    assert sorted(map(tuple, tag_substitutes(panel).collect())) == [("Assets", "TotalAssets", 2, 1, 1), ("NetIncomeLoss", "Result", 1, 1, 0)]


def test_sums_must_hold_in_most_statements(spark):
    rows = [(f, tag, 20201231, None, value) for f, values in {
        "f1": {"Total": 7, "Own": 3, "Debt": 4}, "f2": {"Total": 1, "Own": -3, "Debt": 4}, "f3": {"Total": 9, "Own": 3, "Debt": 4},
        "f4": {"Half": 2, "Own": 1, "Tax": 1}, "f5": {"Half": 3, "Own": 1, "Tax": 1}, "f6": {"Total": 0, "Own": 3, "Debt": 4}}.items()
            for tag, value in values.items()]
    rows += [("f7", "Total", 20201231, None, 7), ("f7", "Total", 20201231, None, 8), ("f7", "Own", 20201231, None, 3), ("f7", "Debt", 20201231, None, 4)]
    assert [tuple(r) for r in tag_sums(facts(spark, rows)).collect()] == [("Total", "Debt", "Own", 3, 2)]


def test_pairs_of_tags_are_compared_without_a_shuffle(spark):
    plan = tag_sums(facts(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 1 and "rightHint=(strategy=broadcast)" in joins[0]


@pytest.fixture(scope="module")
def yearly(spark):
    """Profits that grow by a tenth a year, with losses now and then, up to 2023."""
    random = np.random.default_rng(4)
    rows = []
    for cik in range(200):
        level = float(random.uniform(1e3, 1e6))
        for year in range(2012, 2024):
            level *= random.normal(1.1, 0.03)
            rows.append((cik, str(year), "Food", Decimal(round(level * (-1 if random.random() < 0.15 else 1))), Decimal(round(level * 20))))
    return spark.createDataFrame(rows, "cik long, year string, industry string, profits decimal(38,4), assets decimal(38,4)")


def test_forecast_beats_last_year_and_ignores_later_rows(spark, yearly):
    got = profit_forecast(yearly, 2023).toPandas().astype(float)
    error = lambda guess: ((guess - got["actual"]).abs() / got["previous"].abs()).median()
    assert len(got) == 200 and error(got["forecast"]) < 0.5 * error(got["previous"])
    later = F.col("year") >= "2023"
    changed = yearly.withColumns({c: F.when(later, F.col(c) * -50).otherwise(F.col(c)).cast("decimal(38,4)") for c in ("profits", "assets")}).where("cik % 3 > 0 or year < '2023'")
    forecasts = lambda rows: {r.cik: r.forecast for r in profit_forecast(rows, 2023).collect()}
    assert forecasts(changed) == pytest.approx(forecasts(yearly), rel=1e-9)


def test_forecast_with_little_history(spark):
    rows = [(1, "2022", Decimal(5)), (2, "2022", Decimal(0)), (3, "2021", Decimal(5)), (4, "2022", None), (5, "2022", Decimal(-5)), (5, "2023", Decimal(1))]
    few = spark.createDataFrame([(c, y, "Food", p, None) for c, y, p in rows], "cik long, year string, industry string, profits decimal(38,4), assets decimal(38,4)")
    assert sorted(map(tuple, profit_forecast(few, 2023).collect())) == [(1, 5, None, 5.0), (2, 0, None, 0.0), (5, -5, 1, -5.0)]


def test_forecast_beats_last_year_on_filings(spark, sf001):
    got = queries.profit_forecast(spark, sf001.replace("sf0.01", "sf0.1")).toPandas()
    assert got["forecast"].notna().all()
    got = got[got["actual"].notna() & (got["previous"] != 0)].astype(float)
    error = lambda guess: ((guess - got["actual"]).abs() / got["previous"].abs()).median()
    assert len(got) >= 100 and error(got["forecast"]) < error(got["previous"])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_successors_match_a_comparison_of_all_names(spark):
    random = np.random.default_rng(8)
    letters = lambda n: "".join(random.choice(list("abcdeé ö-"), n))
    names = ["aaaaaaaaaa", "Ab", "é", "--", *(letters(random.integers(1, 30)) for _ in range(60))]
    rows = []
    for i, name in enumerate(names):
        rows.append((2 * i, 1000 + i, name, 100, "Town ", 20100101, 20150630))
        changed = list(name)
        for _ in range(random.integers(0, max(1, len(name) // 3) + 1)):
            changed[random.integers(len(changed)) if len(changed) > 1 else 0] = random.choice(list("xyz"))
        rows.append((2 * i + 1, 2000 + i, "".join(changed).upper(), 120, "TOWN", 20150701, None))
    odd = [(900, 3000, names[0], 100, "Town", 20160629, None), (906, 3006, names[0], 100, "Town", 20160630, None), (901, 3001, names[0], 100, "Town", 20150630, None), (902, 3002, names[0], 9000, "Town", 20150701, None),
           (903, 3003, names[0], 100, None, 20150701, None), (904, 3004, names[0], None, "Town", 20150701, None), (905, 3005, names[0], 100, "Town", 20150631, None)]
    table = spark.createDataFrame(rows + odd, "entry_id long, cik long, name string, sic int, cityba string, since int, until int")
    lines = spark.createDataFrame([(1, "Food:"), (2, "0100-0200")], "line_no int, line string")
    plain = lambda name: "".join(c for c in name.lower() if c.isalnum())
    olds = [(r[1], r[2]) for r in rows if r[6]]
    news = [(r[1], r[2]) for r in rows if not r[6]] + [(3000, names[0])]
    want = [(a, b, x, y, d) for a, x in olds for b, y in news if plain(x) and plain(y)
            and 5 * (d := edits(plain(x), plain(y))) <= max(len(plain(x)), len(plain(y)))]
    got = company_successors(table, IndustryClassifier.from_lines(lines))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 20


def joins(df):
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]


def test_yearly_growth_compares_years_without_a_join(spark):
    rows = [(1, "A", "2019", 4), (1, "A", "2020", 5), (1, "A", "2020", 1), (1, "A", "2022", 9), (1, "B", "2021", 0), (1, "B", "2022", 3), (None, "A", "2019", 1), (None, "A", "2020", 1)]
    panel = spark.createDataFrame([(c, t, y, Decimal(v)) for c, t, y, v in rows], "cik long, tag string, year string, value decimal(28,4)")
    got = company_yoy_growth(panel)
    assert sorted(map(tuple, got.collect())) == [(1, "A", "2020", 4, 6, 2, 0.5), (1, "B", "2022", 0, 3, 3, None)]
    assert joins(got) == []


def test_tags_of_reports_are_gathered_once(spark):
    reported = spark.createDataFrame([("f1", "A"), ("f1", "B"), ("f2", "A"), ("f2", "B")], "adsh string, tag string")
    reports = TagReports(reported)
    assert reports.reports.inputFiles()
    assert sorted(tuple(r) for r in reports.patterns().collect()) == [("A", None, "B", 2, 2), ("B", None, "A", 2, 2)]
