"""Company-level figures: yearly metrics, ratios, rankings and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions import industry_code, period_date
from filingframe.functions.columns import real_date
from filingframe.operators.filings import clean_facts
from filingframe.operators.industries import IndustryClassifier
from filingframe.operators.metrics import _pivot_metrics, growth
from filingframe.schemas import ANNUAL_FORM


def company_year_metrics(labelled: DataFrame) -> DataFrame:
    """Per (cik, year, industry): exact sums of each catalogue metric, null when absent."""
    return _pivot_metrics(labelled, ["cik", "year", "industry"])


def company_yoy_growth(panel: DataFrame) -> DataFrame:
    """Year-over-year change of each company's yearly total of each tag.

    The years of a company's tag are dealt to one task once, where they are summed
    and each is compared with the one before it.
    """
    totals = (panel.where(F.col("cik").isNotNull() & F.col("tag").isNotNull()).select("cik", "tag", "year", "value").repartition("cik", "tag")
              .groupBy("cik", "tag", "year").agg(F.sum("value").alias("value")).withColumn("_y", F.col("year").try_cast("int")))
    years = Window.partitionBy("cik", "tag").orderBy("_y")
    both = (totals.withColumns({"prev_value": F.lag("value").over(years), "_before": F.lag("_y").over(years)})
            .where(F.col("_before") == F.col("_y") - 1).withColumn("change", F.col("value") - F.col("prev_value")))
    return both.select("cik", "tag", "year", "prev_value", "value", "change", growth())


def top_companies(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` companies by assets per (year, industry), ties by cik.

    ``row_number() <= k`` lets Spark insert a partial window group limit before
    the shuffle, so at most ``k`` rows per group leave each map task.
    """
    m = metrics.where(F.col("assets").isNotNull())
    w = Window.partitionBy("year", "industry").orderBy(F.desc("assets"), F.asc("cik"))
    r = m.withColumn("asset_rank", F.row_number().over(w)).where(F.col("asset_rank") <= k)
    return r.select("year", "industry", F.col("asset_rank").cast("int"), "cik", "assets")


def company_industry_share(metrics: DataFrame) -> DataFrame:
    """Each company's share of its industry's yearly assets (aggregate then join back)."""
    m = metrics.where(F.col("assets").isNotNull()).select("cik", "year", "industry", "assets")
    totals = m.groupBy("year", "industry").agg(F.sum("assets").alias("industry_assets"))
    out = m.join(totals, ["year", "industry"])
    return out.select("cik", "year", "industry", "assets", "industry_assets",
                      F.when(F.col("industry_assets") != 0,
                             F.col("assets").cast("double") / F.col("industry_assets").cast("double"))
                      .alias("share"))


def exact_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per group, without gathering a group in one task.

    A mergeable ``percentile_approx`` summary brackets the two middle ranks
    (quantiles 0.5 -/+ 2/accuracy; its rank error is at most n/accuracy).  An
    exact count of the values under the lower bracket and the distinct values
    inside the bracket (about 4n/accuracy of them, with their counts) then
    give the two middle values exactly.  A group whose bracket misses a middle
    rank falls back to the exact ``percentile`` for that group alone.
    Returns keys and ``median`` (the mean of the middle values, a double).
    """
    d = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    eps = 2.0 / accuracy
    stats = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                 F.percentile_approx("_v", [0.5 - eps, 0.5 + eps], accuracy).alias("_b"))
    stats = stats.select(*keys, F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                         F.floor((F.col("_n") + 1) / 2).cast("long").alias("_lo_rank"),
                         F.ceil((F.col("_n") + 1) / 2).cast("long").alias("_hi_rank"))
    j = d.join(stats, keys)
    below = j.groupBy(*keys).agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"))
    band = (j.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    band = band.join(below, keys).join(stats.select(*keys, "_lo_rank", "_hi_rank"), keys)
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    band = band.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
    picked = band.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= F.col("_lo_rank"), F.col("_v"))).alias("_x_lo"),
        F.min(F.when(F.col("_cum") >= F.col("_hi_rank"), F.col("_v"))).alias("_x_hi"),
        F.first("_below").alias("_below"), F.first("_lo_rank").alias("_lo_rank"))
    found = picked.where(F.col("_x_lo").isNotNull() & F.col("_x_hi").isNotNull()
                         & (F.col("_below") < F.col("_lo_rank")))
    medians = found.select(*keys, ((F.col("_x_lo").cast("double") + F.col("_x_hi").cast("double")) / 2)
                           .alias("median"))
    missed = stats.select(*keys).join(found.select(*keys), keys, "left_anti")
    fallback = (d.join(missed, keys).groupBy(*keys)
                .agg(F.percentile(F.col("_v").cast("double"), 0.5).alias("median")))
    return medians.unionByName(fallback)


def industry_median_assets(metrics: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum of company assets per (year, industry)."""
    m = metrics.where(F.col("assets").isNotNull())
    spread = m.groupBy("year", "industry").agg(
        F.count(F.lit(1)).alias("companies"), F.min("assets").alias("min_assets"),
        F.max("assets").alias("max_assets"))
    med = exact_median(m, ["year", "industry"], "assets")
    return spread.join(med, ["year", "industry"]).select(
        "year", "industry", "companies", F.col("median").alias("median_assets"), "min_assets", "max_assets")


def approx_roa_quantiles(company_ratios: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of company ROA per (year, industry).

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    cost does not depend on how large a group is.
    """
    r = company_ratios.where(F.col("roa").isNotNull())
    q = F.percentile_approx("roa", [0.5, 0.9], accuracy)
    return (r.groupBy("year", "industry")
            .agg(F.count(F.lit(1)).alias("companies"), q.alias("q"))
            .select("year", "industry", "companies", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def balance_check(panel: DataFrame, assets_tag: str = "Assets",
                  total_tag: str = "LiabilitiesAndStockholdersEquity") -> DataFrame:
    """Compare total assets with total liabilities and equity per (cik, ddate)."""
    p = panel.where(F.col("tag").isin(assets_tag, total_tag))
    g = p.groupBy("cik", "ddate").agg(
        F.max(F.when(F.col("tag") == assets_tag, F.col("value"))).alias("assets"),
        F.max(F.when(F.col("tag") == total_tag, F.col("value"))).alias("liabilities_and_equity"))
    g = g.where(F.col("assets").isNotNull() & F.col("liabilities_and_equity").isNotNull())
    diff = (F.col("assets") - F.col("liabilities_and_equity")).cast("decimal(29,4)")
    return g.select("cik", "ddate", "assets", "liabilities_and_equity", diff.alias("difference"),
                    (diff == 0).alias("balanced"))


def scale_outliers(panel: DataFrame, factor: int = 500) -> DataFrame:
    """Numbers at least ``factor`` times both neighbouring periods' magnitudes.

    Each (cik, tag) window holds one row per period date, so it is bounded by
    the number of periods a company reports.
    """
    w = Window.partitionBy("cik", "tag").orderBy("ddate")
    df = panel.select("cik", "tag", "ddate", "value",
                      F.lag("value").over(w).alias("prev_value"),
                      F.lead("value").over(w).alias("next_value"))
    big = F.abs(F.col("value"))
    cond = (F.col("prev_value").isNotNull() & F.col("next_value").isNotNull()
            & (F.col("prev_value") != 0) & (F.col("next_value") != 0)
            & (big >= F.abs(F.col("prev_value")) * factor)
            & (big >= F.abs(F.col("next_value")) * factor))
    return df.where(cond)


def company_series(panel: DataFrame, cik: int, tag: str) -> DataFrame:
    """One company's values of one tag in period date order (null dates last)."""
    s = panel.where((F.col("cik") == F.lit(cik)) & (F.col("tag") == F.lit(tag)))
    return (s.select(period_date("ddate").alias("period_date"), "ddate", "value")
            .orderBy(F.asc_nulls_last("period_date"), "ddate"))


def company_dimension(sub: DataFrame, classifier: IndustryClassifier) -> DataFrame:
    """Current record per company from its latest filing (filed, accepted, adsh).

    A two-phase ``max`` keeps one candidate row per company in each map task.
    """
    latest = sub.groupBy("cik").agg(F.max(F.struct(
        "filed", "accepted", "adsh", "name", "sic", "countryba", "stprba")).alias("w"))
    df = latest.select("cik", F.col("w.name").alias("name"),
                       industry_code("w.sic").alias("sic"),
                       F.col("w.countryba").alias("countryba"), F.col("w.stprba").alias("stprba"),
                       F.col("w.filed").alias("last_filed"), F.col("w.accepted").alias("last_accepted"),
                       F.col("w.adsh").alias("last_adsh"))
    return classifier.classify(df, "sic", "industry")


def _annual_filings(clean: DataFrame, classifier: IndustryClassifier) -> DataFrame:
    f = clean.select("cik", "adsh", "filed", "sic").distinct()
    return classifier.classify(f, "sic", "industry")


def industry_changes(clean: DataFrame, classifier: IndustryClassifier) -> DataFrame:
    """Filings whose code differs from the company's previous annual report."""
    f = _annual_filings(clean, classifier)
    w = Window.partitionBy("cik").orderBy("filed", "adsh")
    f = f.select("*", F.lag("adsh").over(w).alias("prev_adsh"), F.lag("sic").over(w).alias("old_sic"),
                 F.lag("industry").over(w).alias("old_industry"))
    return f.where(F.col("prev_adsh").isNotNull() & (F.col("sic") != F.col("old_sic"))).select(
        "cik", "prev_adsh", "adsh", "filed", "old_sic", F.col("sic").alias("new_sic"),
        "old_industry", F.col("industry").alias("new_industry"))


def company_industry_history(clean: DataFrame, classifier: IndustryClassifier) -> DataFrame:
    """Runs of consecutive annual reports in one industry, as validity intervals."""
    f = _annual_filings(clean, classifier)
    w = Window.partitionBy("cik").orderBy("filed", "adsh")
    f = f.withColumn("_new", F.when(F.lag("industry").over(w).eqNullSafe(F.col("industry")), 0).otherwise(1))
    f = f.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = f.groupBy("cik", "_run").agg(
        F.first("industry").alias("industry"),
        F.min(F.struct("filed", "adsh")).alias("_first"), F.count(F.lit(1)).alias("filings"))
    rw = Window.partitionBy("cik").orderBy("_run")
    return runs.select("cik", "industry", F.col("_first.filed").alias("valid_from"),
                       F.lead(F.col("_first.filed")).over(rw).alias("valid_to"), "filings")


def industry_concentration(metrics: DataFrame) -> DataFrame:
    """Concentration of assets per (year, industry): the Herfindahl index
    (sum of squared company shares), the largest share and the company count.

    One aggregate for the industry totals, a join back, then a second
    aggregate; groups whose total assets are zero have null shares and index.
    """
    shares = company_industry_share(metrics)
    return shares.groupBy("year", "industry").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
        F.max("share").alias("top_share"))


def filing_calendar(sub: DataFrame) -> DataFrame:
    """Each company's usual filing month of annual reports, and the reports filed in other months.

    A report counts once however often its row repeats. On a tie the earlier
    month is the usual one. Reports without a real filing date are left out.
    """
    reports = (sub.where(F.col("form") == ANNUAL_FORM).select("cik", "adsh", F.month(real_date("filed")).alias("month"))
               .where("month is not null").groupBy("cik", "adsh").agg(F.min("month").alias("month")))
    months = reports.groupBy("cik", "month").agg(F.count(F.lit(1)).alias("n"), F.collect_list("adsh").alias("reports"))
    companies = months.groupBy("cik").agg(
        F.min(F.struct(-F.col("n"), "month"))["month"].alias("usual_month"), F.sum("n").alias("filings"),
        F.collect_list(F.struct("month", "reports")).alias("months"))
    off = F.filter("months", lambda m: m["month"] != F.col("usual_month"))
    return companies.select("cik", "usual_month", "filings",
                            F.array_sort(F.flatten(F.transform(off, lambda m: m["reports"]))).alias("off_calendar"))


def company_quarters(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Single-quarter values, reported or worked out from longer periods.

    A quarter that is only part of a half-year, nine-month or annual figure is
    that figure less the one a quarter shorter that ends three months earlier.
    """
    facts = clean_facts(num, durations=(1, 2, 3, 4)).where(real_date("ddate").isNotNull())
    filings = sub.where((F.col("prevrpt") == 0) & F.col("form").isin("10-K", "10-Q")).select("quarter", "adsh", "cik", "filed")
    latest = [F.max(F.when(F.col("qtrs") == n, F.struct("filed", "adsh", "value")))["value"].alias(f"v{n}") for n in range(1, 5)]
    values = facts.join(filings, ["quarter", "adsh"]).groupBy("cik", "tag", "ddate").agg(*latest)
    end = real_date("ddate")
    earlier = F.add_months(end, -3)
    earlier = F.when(end == F.last_day(end), F.last_day(earlier)).otherwise(earlier)
    values = values.withColumn("earlier", F.date_format(earlier, "yyyyMMdd").cast("int"))
    before = values.select(F.col("cik").alias("b_cik"), F.col("tag").alias("b_tag"), F.col("ddate").alias("b_ddate"),
                           *[F.col(f"v{n}").alias(f"b{n}") for n in range(1, 4)])
    same = F.col("cik").eqNullSafe(F.col("b_cik")) & (F.col("tag") == F.col("b_tag")) & (F.col("earlier") == F.col("b_ddate"))
    derived = F.coalesce(*[F.col(f"v{n}") - F.col(f"b{n - 1}") for n in range(2, 5)])
    return values.join(before, same, "left").select(
        "cik", "tag", "ddate", F.coalesce(F.col("v1").cast("decimal(29,4)"), derived).cast("decimal(29,4)").alias("value"),
        F.when(F.col("v1").isNotNull(), "reported").otherwise("derived").alias("source")).where("value is not null")
