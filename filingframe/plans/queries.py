"""Ready-made jobs over a folder of landed tables (``num``, ``sub``,
``industry_lines`` as Parquet).  Each takes a session and the folder and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.functions import industry_code, period_year
from filingframe.functions import period_date as period_date_of
from filingframe.operators import companies, filings as fl, forecasts, industries, metrics, patterns, segments, successors, tags, versions
from filingframe.plans.model import FilingModel
from filingframe.schemas import AMENDED_FORM, ANNUAL_FORM
from filingframe.session import work_dir
from filingframe.sources.tables import FilingTables, read_table


def model(spark: SparkSession, folder: str) -> FilingModel:
    return FilingModel.from_tables(FilingTables.from_folder(spark, folder))


# ----- filters, joins and versions ---------------------------------------

def clean_facts(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).clean_facts()


def clean_filings(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).clean_filings()


def join_facts_filings(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).joined()


def latest_facts(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).latest()


def facts_as_of(spark: SparkSession, folder: str, as_of: int = 20151231) -> DataFrame:
    return model(spark, folder).latest(as_of=as_of)


def fact_versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.fact_versions(model(spark, folder).joined())


def restatements(spark: SparkSession, folder: str) -> DataFrame:
    return versions.restatements(model(spark, folder).joined())


def restatement_rates(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return versions.restatement_rates(m.joined(), m.classifier, m.catalogue)


def tied_latest_keys(spark: SparkSession, folder: str) -> DataFrame:
    return versions.tied_latest_keys(model(spark, folder).joined())


def duration_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.duration_collisions(model(spark, folder).joined(keep_qtrs=True))


def multi_date_years(spark: SparkSession, folder: str) -> DataFrame:
    return versions.multi_date_years(model(spark, folder).latest())


def amendment_differences(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    facts = fl.clean_facts(m.num).select("quarter", "adsh", "tag", "ddate", "value")

    def paired(form: str) -> DataFrame:
        subs = m.sub.where(F.col("form") == form).select("quarter", "adsh", "cik", "filed")
        return facts.join(subs, ["quarter", "adsh"])

    return versions.amendment_differences(paired(AMENDED_FORM), paired(ANNUAL_FORM))


# ----- scalar columns and industries --------------------------------------

def cast_sic(spark: SparkSession, folder: str) -> DataFrame:
    sub = model(spark, folder).sub
    return sub.select("sic").where(F.col("sic").isNotNull()).distinct() \
        .select("sic", industry_code("sic").alias("code"))


def period_date(spark: SparkSession, folder: str) -> DataFrame:
    num = model(spark, folder).num
    return num.select("ddate").distinct().select(
        "ddate", period_year("ddate").alias("year"), period_date_of("ddate").alias("period_date"))


def industry_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).ranges


def industry_range_issues(spark: SparkSession, folder: str) -> DataFrame:
    return industries.range_issues(model(spark, folder).industry_lines)


def classify_industry(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return industries.classify_codes(m.sub, m.classifier)


def industry_code_map(spark: SparkSession, folder: str) -> DataFrame:
    return industries.code_map(spark, model(spark, folder).classifier)


def unclassified_codes(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    c = m.classifier.classify(m.clean_filings(), "sic", "industry")
    return (c.where(F.col("industry") == "Other").groupBy(F.col("sic").alias("code"))
            .agg(F.countDistinct("adsh").alias("filings"), F.countDistinct("cik").alias("companies")))


# ----- yearly industry figures ------------------------------------------

def industry_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship figures over landed tables: yearly industry totals of the catalogue metrics."""
    return metrics.industry_totals(model(spark, folder).labelled())


def industry_year_total(spark: SparkSession, folder: str, tag: str = "NetIncomeLoss",
                        label: str = "profits") -> DataFrame:
    m = FilingModel.from_tables(FilingTables.from_folder(spark, folder), catalogue={label: tag})
    return metrics.industry_year_total(m.latest(), m.classifier, label)


def industry_fundamentals_as_of(spark: SparkSession, folder: str, as_of: int = 20151231) -> DataFrame:
    return metrics.industry_totals(model(spark, folder).labelled(as_of=as_of))


def industry_metrics_wide(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.industry_metrics_wide(model(spark, folder).labelled())


def industry_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ratios(industry_metrics_wide(spark, folder), ["year", "industry"])


def industry_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.industry_yoy_growth(industry_fundamentals(spark, folder))


def industry_growth_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly change of each industry total by continuing, new, vanished and switching companies."""
    return metrics.industry_growth_sources(model(spark, folder).labelled())


def industry_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.industry_rollup(industry_fundamentals(spark, folder))


def industry_company_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.industry_company_counts(model(spark, folder).labelled())


def approx_company_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_company_counts(model(spark, folder).labelled())


def cumulative_industry_profits(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cumulative_profits(industry_fundamentals(spark, folder))


def metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.metric_coverage(model(spark, folder).labelled())


# ----- company figures ---------------------------------------------------

def company_year_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return companies.company_year_metrics(model(spark, folder).labelled())


def company_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ratios(company_year_metrics(spark, folder), ["cik", "year", "industry"])


def top_companies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return companies.top_companies(company_year_metrics(spark, folder), k)


def company_industry_share(spark: SparkSession, folder: str) -> DataFrame:
    return companies.company_industry_share(company_year_metrics(spark, folder))


def industry_median_assets(spark: SparkSession, folder: str) -> DataFrame:
    return companies.industry_median_assets(company_year_metrics(spark, folder))


def approx_roa_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return companies.approx_roa_quantiles(company_ratios(spark, folder))


def company_panel(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).panel()


def panel_profit_totals(spark: SparkSession, folder: str) -> DataFrame:
    p = company_panel(spark, folder).where(F.col("tag") == "NetIncomeLoss")
    return p.groupBy("year", "industry").agg(F.sum("value").alias("value")) \
        .select("year", "industry", "value", F.lit("profit").alias("metric"))


def company_series(spark: SparkSession, folder: str, cik: int = 412777,
                   tag: str = "Assets") -> DataFrame:
    return companies.company_series(company_panel(spark, folder), cik, tag)


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    p = company_panel(spark, folder)
    g = p.agg(F.count(F.lit(1)).alias("row_count"),
              F.countDistinct(F.struct("cik", "tag", "ddate")).alias("key_count"))
    return g.select("row_count", "key_count", (F.col("row_count") - F.col("key_count")).alias("duplicated"))


def company_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return companies.company_yoy_growth(company_panel(spark, folder))


def balance_check(spark: SparkSession, folder: str) -> DataFrame:
    return companies.balance_check(company_panel(spark, folder))


def scale_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return companies.scale_outliers(company_panel(spark, folder))


def company_filing_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Usual filing month of each company's annual reports, and the reports that break it."""
    return companies.filing_calendar(model(spark, folder).sub)


def company_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's values by single quarter, reported or derived."""
    m = model(spark, folder)
    return companies.company_quarters(m.num, m.sub)


def segment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's, product's or region's latest numbers and share of the company's."""
    m = model(spark, folder)
    return segments.segment_breakdown(m.num, m.sub, m.panel())


def profit_forecast(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Each company's profits of a year as forecast from earlier years, next to the actual ones."""
    return forecasts.profit_forecast(company_year_metrics(spark, folder), year)


def company_successors(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that may carry on the business of one whose registration ended."""
    return successors.company_successors(read_table(spark, folder, "registrations"), model(spark, folder).classifier)


def company_dimension(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Current record per company, kept by upserting filings into a company table keyed by cik."""
    from filingframe.streaming.upsert import company_table, upsert_companies
    m = model(spark, folder)
    table_dir = table_dir or work_dir(spark, "company_dimension")
    upsert_companies(spark, m.sub, table_dir)
    return company_table(spark, table_dir, m.classifier)


def company_industry_history(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return companies.company_industry_history(m.clean_filings(), m.classifier)


def industry_changes(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return companies.industry_changes(m.clean_filings(), m.classifier)


# ----- audits -------------------------------------------------------------

def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).stage_counts()


def tag_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that carry the same numbers as a catalogue tag."""
    return tags.tag_substitutes(company_panel(spark, folder))


def tag_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that are the sum of two others in most statements."""
    return tags.tag_sums(model(spark, folder).num)


def filing_tag_patterns(spark: SparkSession, folder: str, patterns_path: str | None = None) -> DataFrame:
    """Annual reports that leave out a tag which usually comes with others; the patterns are written as a table."""
    m = model(spark, folder)
    reports = patterns.TagReports(patterns.reported_tags(m.num, m.sub))
    patterns_path = patterns_path or work_dir(spark, "tag_patterns")
    reports.patterns().write.parquet(patterns_path)
    return reports.broken(spark.read.parquet(patterns_path))


# ----- peers, clusters and industry prediction ------------------------------

def peer_companies(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    from filingframe.operators.similarity import peer_companies as peers
    return peers(company_ratios(spark, folder), k)


def company_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    from filingframe.operators.similarity import company_clusters as clusters
    ratios = company_ratios(spark, folder)
    return clusters(company_year_metrics(spark, folder).join(ratios, ["cik", "year", "industry"]), k)


def sic_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted industry of filings without a usable code, from the tags and
    sizes they report; the model trains on filings whose code is usable."""
    from pyspark.ml.functions import vector_to_array

    from filingframe.operators.similarity import filing_features, predict_industry
    m = model(spark, folder)
    facts = fl.clean_facts(m.num).select("quarter", "adsh", "tag", "value")
    subs = m.sub.dropDuplicates(["quarter", "adsh"]).select(
        "quarter", "adsh", "cik", "form", industry_code("sic").alias("code"))
    feats = filing_features(facts, subs)
    labelled = m.classifier.classify(feats.where(F.col("code").isNotNull()), "code", "industry")
    unlabelled = feats.where(F.col("code").isNull())
    predictions = predict_industry(labelled, unlabelled)
    return predictions.select("quarter", "adsh", "cik", "form", "predicted_industry",
                              vector_to_array("probability").alias("_p")) \
        .select("quarter", "adsh", "cik", "form", "predicted_industry",
                F.array_max("_p").alias("confidence"))


# ----- single steps of the flagship job -------------------------------------

def filter_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_taxonomy(model(spark, folder).num)


def filter_has_value(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_has_value(model(spark, folder).num)


def filter_no_segment(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_no_segment(model(spark, folder).num)


def filter_no_coregistrant(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_no_coregistrant(model(spark, folder).num)


def filter_unit(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_unit(model(spark, folder).num)


def filter_duration(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_duration(model(spark, folder).num)


def filter_metric_tags(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_tags(model(spark, folder).num)


def filter_not_superseded(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_not_superseded(model(spark, folder).sub)


def filter_form(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_form(model(spark, folder).sub)


def filter_has_sic(spark: SparkSession, folder: str) -> DataFrame:
    return fl.filter_has_code(model(spark, folder).sub)


def classified_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest catalogue facts with period year and industry: tag, industry, year, value."""
    m = model(spark, folder)
    df = m.classifier.classify(m.latest().withColumn("year", period_year("ddate")), "sic", "industry")
    return df.select("tag", "industry", "year", "value")


def filter_tag(spark: SparkSession, folder: str, tag: str = "NetIncomeLoss") -> DataFrame:
    """Classified facts of one tag, the input of one metric's sum."""
    return classified_facts(spark, folder).where(F.col("tag") == tag)


def metric_label(spark: SparkSession, folder: str) -> DataFrame:
    """Latest catalogue facts labelled with every metric their tag feeds."""
    from filingframe.functions import metric_of_tag
    latest = model(spark, folder).latest()
    return latest.select("cik", "tag", "ddate", F.explode(metric_of_tag("tag")).alias("metric"))


def industry_year_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All catalogue metrics summed by year and industry in one aggregate, in long form."""
    return industry_fundamentals(spark, folder)


def period_year_of_facts(spark: SparkSession, folder: str) -> DataFrame:
    num = model(spark, folder).num
    return num.select("ddate").distinct().select("ddate", period_year("ddate").alias("year"))


def filter_company_tag(spark: SparkSession, folder: str, cik: int = 412777, tag: str = "Assets") -> DataFrame:
    """Panel rows of one company and one tag."""
    p = company_panel(spark, folder)
    return p.where((F.col("cik") == F.lit(cik)) & (F.col("tag") == F.lit(tag)))


def fact_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows in the all-tag panel."""
    return company_panel(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` panel rows in key order, a checkable preview."""
    return company_panel(spark, folder).orderBy("cik", "tag", "ddate").limit(n)


def industry_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return companies.industry_concentration(company_year_metrics(spark, folder))


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Industry totals from first-filed versus latest versions of each number."""
    m = model(spark, folder)
    return versions.restatement_impact(m.joined(), m.classifier, m.catalogue)
