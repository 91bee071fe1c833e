"""Peer groups, clusters and industry prediction over company-year figures."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.session import checkpoint_root

PEER_DIMS = ["roa", "roe", "equity_ratio"]


def _written(df: DataFrame) -> DataFrame:
    """The rows, written once to the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _cells(df: DataFrame, h: float, prefix: str = "c") -> DataFrame:
    return df.select("*", *[F.floor(F.col(d) / F.lit(h)).cast("long").alias(f"{prefix}{i}")
                            for i, d in enumerate(PEER_DIMS)])


def peer_companies(points: DataFrame, k: int = 5, start_cell: float = 1e-3, growth: float = 4.0,
                   max_levels: int = 40) -> DataFrame:
    """The ``k`` nearest other companies of each company-year, by Euclidean
    distance on (roa, roe, equity_ratio) within the same year.

    Multi-resolution grid join: at cell size ``h`` every point meets the points
    of its own and the 26 neighbouring cells (an equi-join on the cell key),
    which include every point within distance ``h``.  A point with at least
    ``k`` peers within ``h`` (or with all of its year's peers there) is
    resolved exactly; the others retry with a larger cell.  Pairs per level
    stay near ``k`` times a constant per point in dense regions, and no year is
    gathered into one task.
    """
    spark = points.sparkSession
    complete = F.lit(True)
    for d in PEER_DIMS:
        complete = complete & F.col(d).isNotNull()
    pts = points.select("cik", "year", "industry", *PEER_DIMS).where(complete)
    pts = pts.transform(_written)
    # Peers available per point: all points of the year with another cik.
    per_year = pts.groupBy("year").agg(F.count(F.lit(1)).alias("n_year"))
    per_cik = pts.groupBy("year", "cik").agg(F.count(F.lit(1)).alias("n_cik"))
    todo = (pts.join(per_year, "year").join(per_cik, ["year", "cik"])
            .withColumn("available", F.col("n_year") - F.col("n_cik")).drop("n_year", "n_cik"))
    todo = todo.where(F.col("available") > 0).transform(_written)
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=len(PEER_DIMS))]
    found: list[DataFrame] = []
    h = start_cell
    for _ in range(max_levels):
        if todo.isEmpty():
            break
        probe = _cells(todo, h).withColumn("off", F.explode(F.array(*[F.array(*[F.lit(v) for v in o])
                                                                       for o in offsets])))
        probe = probe.select("cik", "year", "industry", *PEER_DIMS, "available",
                             *[(F.col(f"c{i}") + F.col("off")[i]).alias(f"n{i}") for i in range(len(PEER_DIMS))])
        cand = _cells(pts, h, "m").select(
            F.col("cik").alias("peer_cik"), F.col("year").alias("peer_year"),
            F.col("industry").alias("peer_industry"), *[F.col(d).alias(f"p_{d}") for d in PEER_DIMS],
            *[f"m{i}" for i in range(len(PEER_DIMS))])
        same_cell = [probe[f"n{i}"] == cand[f"m{i}"] for i in range(len(PEER_DIMS))]
        pairs = probe.join(cand, [probe["year"] == cand["peer_year"], *same_cell])
        dist = F.sqrt(sum((F.col(d) - F.col(f"p_{d}")) ** 2 for d in PEER_DIMS))
        pairs = pairs.where(F.col("cik") != F.col("peer_cik")).select(
            "cik", "year", "industry", "available", "peer_cik", "peer_industry", dist.alias("distance"))
        pairs = pairs.where(F.col("distance") <= F.lit(h))
        key = ["cik", "year", "industry"]
        counted = pairs.withColumn("within", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        done = counted.where((F.col("within") >= k) | (F.col("within") >= F.col("available")))
        ranked = done.withColumn("r", F.row_number().over(
            Window.partitionBy(*key).orderBy("distance", "peer_cik", "peer_industry"))).where(F.col("r") <= k)
        ranked = ranked.select(*key, "peer_cik", "peer_industry", "distance").transform(_written)
        found.append(ranked)
        todo = todo.join(ranked.select(*key).distinct(), key, "left_anti").transform(_written)
        h *= growth
    else:
        # Points still open after the last level (extreme ratios) are compared
        # with every point of their year; only those few points take this path.
        if not todo.isEmpty():
            cand = pts.select(F.col("cik").alias("peer_cik"), F.col("year").alias("peer_year"),
                              F.col("industry").alias("peer_industry"),
                              *[F.col(d).alias(f"p_{d}") for d in PEER_DIMS])
            dist = F.sqrt(sum((F.col(d) - F.col(f"p_{d}")) ** 2 for d in PEER_DIMS))
            rest = (todo.join(cand, todo["year"] == cand["peer_year"])
                    .where(F.col("cik") != F.col("peer_cik"))
                    .select("cik", "year", "industry", "peer_cik", "peer_industry", dist.alias("distance")))
            key = ["cik", "year", "industry"]
            rest = rest.withColumn("r", F.row_number().over(
                Window.partitionBy(*key).orderBy("distance", "peer_cik", "peer_industry"))).where(F.col("r") <= k)
            found.append(rest.select(*key, "peer_cik", "peer_industry", "distance"))
    out = found[0] if found else spark.createDataFrame(
        [], "cik bigint, year string, industry string, peer_cik bigint, peer_industry string, distance double")
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def profile_features(metrics: DataFrame) -> DataFrame:
    """Scale-free features of a company-year: signed log sizes and ratios."""
    def slog(c: str) -> F.Column:
        return F.coalesce(F.asinh(F.col(c).cast("double") / 1e6), F.lit(0.0))

    def safe(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return metrics.select(
        "*", F.array(slog("profits"), slog("assets"), slog("stockholders_equity"), slog("capital_expenditures"),
                     F.asinh(safe("roa")), F.asinh(safe("roe")), F.asinh(safe("equity_ratio")),
                     F.asinh(safe("capex_ratio"))).alias("features_arr"))


def company_clusters(metrics_with_ratios: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """K-means clusters of company-years over standardised profile features.

    Spark ML's k-means refines the centres with distributed passes; only the
    ``k`` centres travel to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector

    # Iterative fitting rereads its input, so the features are materialised once.
    df = profile_features(metrics_with_ratios).withColumn("raw", array_to_vector("features_arr")).transform(_written)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(df).transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select("cik", "year", "industry", F.col("cluster").cast("int").alias("cluster"),
                      "profits", "assets", "stockholders_equity", "capital_expenditures")


def filing_features(facts: DataFrame, filings: DataFrame, num_features: int = 1 << 12) -> DataFrame:
    """Per filing: a hashed bag of the tags it reports plus signed log sizes of
    the catalogue metrics, as one feature vector.

    ``facts`` holds (quarter, adsh, tag, value) and ``filings`` (quarter, adsh,
    ...); one grouped pass per filing, then Spark ML transformers.
    """
    from pyspark.ml.feature import HashingTF, VectorAssembler

    def slog(tag: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("tag") == tag, F.asinh(F.col("value").cast("double") / 1e6))),
                          F.lit(0.0))

    per_filing = facts.groupBy("quarter", "adsh").agg(
        F.collect_set("tag").alias("tag_list"),
        *[slog(t).alias(f"log_{t}") for t in ("NetIncomeLoss", "Assets", "StockholdersEquity",
                                             "Liabilities", "Revenues")])
    joined = filings.join(per_filing, ["quarter", "adsh"])
    hashed = HashingTF(inputCol="tag_list", outputCol="tag_counts", numFeatures=num_features).transform(joined)
    dense = [c for c in hashed.columns if c.startswith("log_")]
    return VectorAssembler(inputCols=["tag_counts", *dense], outputCol="features").transform(hashed)


def predict_industry(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Train a multinomial logistic regression on all filings with an industry
    and predict the others' ``predicted_industry``."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer, IndexToString

    labelled = labelled.transform(_written)
    indexer = StringIndexer(inputCol="industry", outputCol="label", handleInvalid="skip").fit(labelled)
    data = indexer.transform(labelled)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = lr.fit(data)
    back = IndexToString(inputCol="prediction", outputCol="predicted_industry", labels=indexer.labels)
    return back.transform(model.transform(unlabelled))
