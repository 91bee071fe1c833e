"""Approximate and learned queries against brute force or held-out data."""

import math
import random

from pyspark.sql import functions as F

from filingframe.operators.similarity import peer_companies
from filingframe.plans import queries


def brute_force_peers(points, k):
    out = {}
    for p in points:
        key = (p[0], p[1], p[2])
        ds = sorted(math.dist(p[3:], q[3:]) for q in points if q[1] == p[1] and q[0] != p[0])
        out[key] = ds
    return out


def check_peers(rows, points, k):
    exact = brute_force_peers(points, k)
    per_point = {}
    for r in rows:
        per_point.setdefault((r.cik, r.year, r.industry), []).append(r.distance)
    good = total = 0
    for key, ds in exact.items():
        got = sorted(per_point.get(key, []))
        assert len(got) == min(k, len(ds)), key
        limit = ds[min(k, len(ds)) - 1] if ds else None
        for d in got:
            total += 1
            good += limit is not None and d <= limit + 1e-12
    assert total == 0 or good / total >= 0.9


def test_peers_match_brute_force_on_made_up_points(spark):
    rng = random.Random(3)
    pts = []
    for i in range(300):
        scale = 100.0 if i % 37 == 0 else 0.2          # a few extreme ratios
        pts.append((i, str(2019 + i % 3), "X" if i % 2 else "Y",
                    rng.gauss(0, scale), rng.gauss(0, scale), rng.gauss(0.5, scale)))
    pts.append((0, "2019", "Z", 0.0, 0.0, 0.5))          # one company in two industries
    df = spark.createDataFrame(pts, "cik bigint, year string, industry string, roa double, roe double, "
                                    "equity_ratio double")
    check_peers(peer_companies(df, 5).collect(), pts, 5)


def test_peers_on_company_ratios(spark, sf001):
    ratios = queries.company_ratios(spark, sf001).where(
        F.col("roa").isNotNull() & F.col("roe").isNotNull() & F.col("equity_ratio").isNotNull())
    pts = [tuple(r) for r in ratios.select("cik", "year", "industry", "roa", "roe", "equity_ratio").collect()]
    check_peers(queries.peer_companies(spark, sf001).collect(), pts, 5)


def test_approx_company_counts_within_five_percent(spark, sf001):
    exact = {(r.year, r.industry, r.metric): r.companies
             for r in queries.industry_company_counts(spark, sf001).collect()}
    approx = {(r.year, r.industry, r.metric): r.companies_approx
              for r in queries.approx_company_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_approx_roa_quantiles_rank_error(spark, sf001):
    ratios = queries.company_ratios(spark, sf001).where(F.col("roa").isNotNull())
    groups = {}
    for r in ratios.collect():
        groups.setdefault((r.year, r.industry), []).append(r.roa)
    for r in queries.approx_roa_quantiles(spark, sf001).collect():
        values = sorted(groups[(r.year, r.industry)])
        n = len(values)
        assert r.companies == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= tol for p in positions), (r.year, r.industry, q)


def test_clusters_recover_planted_groups(spark):
    from filingframe.operators.similarity import company_clusters

    # Made-up companies of three sizes, far apart on every figure.
    rows = [(i, "2020", "A", *[float(10 ** (3 * (i % 3) + 1) + i)] * 4, 0.1 * (i % 3), 0.2 * (i % 3), 0.3 * (i % 3), 0.1)
            for i in range(60)]
    names = ["profits", "assets", "stockholders_equity", "capital_expenditures", "roa", "roe", "equity_ratio", "capex_ratio"]
    df = spark.createDataFrame(rows, "cik long, year string, industry string, " + ", ".join(f"{n} double" for n in names))
    found = {r.cik: r.cluster for r in company_clusters(df, k=3).collect()}
    assert len(found) == 60
    groups = [{found[i] for i in range(60) if i % 3 == g} for g in range(3)]
    assert [len(g) for g in groups] == [1, 1, 1] and len(set.union(*groups)) == 3


def test_industry_prediction_beats_the_most_common_industry(spark):
    from filingframe.operators.similarity import filing_features, predict_industry

    # Made-up filings whose tags tell their industry; half of them are kept unlabelled.
    industry = lambda i: ("Banks", "Mines", "Shops")[i % 3]
    facts = [("2020_Q1", f"a{i}", f"{industry(i)}Tag{i % 4}", 5.0) for i in range(120)]
    filings = [("2020_Q1", f"a{i}", industry(i), i) for i in range(120)]
    features = filing_features(spark.createDataFrame(facts, "quarter string, adsh string, tag string, value double"),
                               spark.createDataFrame(filings, "quarter string, adsh string, industry string, n int"))
    held = predict_industry(features.where("n < 60"), features.where("n >= 60").withColumnRenamed("industry", "truth")).collect()
    assert len(held) == 60
    assert sum(r.truth == r.predicted_industry for r in held) > 50


def test_peers_resolve_points_beyond_the_last_level(spark):
    # Made-up points: three ordinary ones and one far outlier, with a single level.
    pts = [(1, "2020", "A", 0.1, 0.2, 0.5), (2, "2020", "A", 0.11, 0.19, 0.52),
           (3, "2020", "B", 0.09, 0.21, 0.49), (4, "2020", "B", 1e9, -1e9, 3.0)]
    df = spark.createDataFrame(pts, "cik bigint, year string, industry string, roa double, roe double, "
                                    "equity_ratio double")
    rows = peer_companies(df, 5, max_levels=1).collect()
    check_peers(rows, pts, 5)
    assert len([r for r in rows if r.cik == 4]) == 3
