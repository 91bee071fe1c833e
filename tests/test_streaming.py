"""Streaming and upsert jobs end equal to the batch results, also after a restart."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.operators.industries import IndustryClassifier
from filingframe.plans import queries
from filingframe.schemas import NUM_COLUMNS, SUB_COLUMNS, struct_of
from filingframe.streaming import latest, upsert
from filingframe.streaming.keyed_table import RUNS_PER_LEVEL, KeyedTable

QUARTER = [("quarter", T.StringType())]


def _split_by_quarter(spark, folder, table, out):
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    quarters = sorted(r[0] for r in df.select("quarter").distinct().collect())
    paths = []
    for i, q in enumerate(quarters):
        path = f"{out}/{table}-src/{i:04d}"
        df.where(F.col("quarter") == q).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, target, upto):
    os.makedirs(target, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                dest = f"{target}/{i:04d}-{name}"
                if not os.path.exists(dest):
                    shutil.copy(f"{path}/{name}", dest)
                    os.utime(dest, (1_600_000_000 + i, 1_600_000_000 + i))


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory, sf001):
    folder = sf001.replace("sf0.01", "sf0.001")
    root = str(tmp_path_factory.mktemp("streams"))
    return folder, root, _split_by_quarter(spark, folder, "num", root), _split_by_quarter(spark, folder, "sub", root)


def _streams(spark, root):
    num = spark.readStream.schema(struct_of(NUM_COLUMNS + QUARTER)).option("maxFilesPerTrigger", 8) \
        .parquet(f"{root}/num-in")
    sub = spark.readStream.schema(struct_of(SUB_COLUMNS + QUARTER)).option("maxFilesPerTrigger", 5) \
        .parquet(f"{root}/sub-in")
    return num, sub


def test_stream_latest_facts_survives_a_restart(spark, small):
    folder, root, num_paths, sub_paths = small
    _feed(num_paths, f"{root}/num-in", len(num_paths) // 2)
    _feed(sub_paths, f"{root}/sub-in", len(sub_paths) // 3)
    state = f"{root}/state-latest"
    latest.stream_latest_facts(*_streams(spark, root), state)
    _feed(num_paths, f"{root}/num-in", len(num_paths))
    _feed(sub_paths, f"{root}/sub-in", len(sub_paths))
    result = latest.stream_latest_facts(*_streams(spark, root), state)
    want = queries.latest_facts(spark, folder)
    assert result.exceptAll(want).count() == 0 and want.exceptAll(result).count() == 0


def test_stream_industry_totals_equal_batch_after_a_restart(spark, small, tmp_path):
    folder, _, num_paths, sub_paths = small
    root = str(tmp_path)
    _feed(num_paths, f"{root}/num-in", len(num_paths) // 3)
    _feed(sub_paths, f"{root}/sub-in", len(sub_paths) // 2)
    lines = spark.read.parquet(f"{folder}/industry_lines.parquet")
    clf = IndustryClassifier.from_lines(lines)
    state = f"{root}/state-totals"
    latest.stream_industry_fundamentals(*_streams(spark, root), clf, state, f"{state}/out")
    _feed(num_paths, f"{root}/num-in", len(num_paths))
    _feed(sub_paths, f"{root}/sub-in", len(sub_paths))
    result = latest.stream_industry_fundamentals(*_streams(spark, root), clf, state, f"{state}/out")
    want = queries.industry_fundamentals(spark, folder)
    assert result.exceptAll(want).count() == 0 and want.exceptAll(result).count() == 0


def test_stream_filing_counts_equal_batch(spark, small):
    folder, root, _, sub_paths = small
    _feed(sub_paths, f"{root}/sub-in", len(sub_paths))
    sub_stream = spark.readStream.schema(struct_of(SUB_COLUMNS + QUARTER)).option("maxFilesPerTrigger", 7) \
        .parquet(f"{root}/sub-in")
    result = latest.stream_filing_counts(sub_stream, f"{root}/state-counts")
    sub = spark.read.parquet(f"{folder}/sub.parquet")
    want = sub.groupBy(F.to_date("accepted").alias("accepted_day"), "form").agg(
        F.countDistinct("adsh").alias("filings"))
    assert result.exceptAll(want).count() == 0 and want.exceptAll(result).count() == 0


def test_upsert_equals_batch_and_reapplying_changes_nothing(spark, small, tmp_path):
    folder = small[0]
    num = spark.read.parquet(f"{folder}/num.parquet")
    sub = spark.read.parquet(f"{folder}/sub.parquet")
    quarters = sorted(r[0] for r in num.select("quarter").union(sub.select("quarter")).distinct().collect())
    table = str(tmp_path / "latest")
    upsert.upsert_latest_facts(spark, num, sub, table, quarters[: len(quarters) // 2])
    result = upsert.upsert_latest_facts(spark, num, sub, table, quarters)
    want = queries.latest_facts(spark, folder)
    assert result.exceptAll(want).count() == 0 and want.exceptAll(result).count() == 0
    upsert.reapply(spark, num, sub, table, quarters[0])
    again = upsert.upsert_latest_facts(spark, num, sub, table, quarters)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_company_upserts_by_quarter_equal_one_pass(spark, sf001, tmp_path):
    from filingframe.operators.companies import company_dimension
    from filingframe.operators.industries import IndustryClassifier
    sub = spark.read.parquet(f"{sf001}/sub.parquet")
    clf = IndustryClassifier.from_lines(spark.read.parquet(f"{sf001}/industry_lines.parquet"))
    quarters = sorted(r[0] for r in sub.select("quarter").distinct().collect())
    groups = [quarters[i::4] for i in range(4)]           # out of order on purpose
    table = str(tmp_path / "companies")
    for g in reversed(groups):
        upsert.upsert_companies(spark, sub.where(F.col("quarter").isin(g)), table)
    got = upsert.company_table(spark, table, clf)
    want = company_dimension(sub, clf).select("cik", "name", "sic", "industry", "countryba", "stprba",
                                              "last_filed")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _stop_once(monkeypatch, at):
    """Make the ``at``-th publication of a run fail, as if the job stopped right after writing it."""
    publish, calls = KeyedTable._publish, []

    def stopping(self, version, runs):
        calls.append(version)
        if len(calls) == at:
            raise RuntimeError("stopped")
        publish(self, version, runs)

    monkeypatch.setattr(KeyedTable, "_publish", stopping)


def test_stop_between_write_and_publication_loses_nothing(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"], ["version"], ["name"])
    rows = lambda *r: spark.createDataFrame(r, "id long, version int, name string")
    with pytest.raises(FileNotFoundError):
        table.snapshot()
    table.merge(rows((1, 1, "a"), (2, 5, "b"), (2, 4, "older")))
    _stop_once(monkeypatch, 1)
    update = rows((1, 2, "c"), (3, 1, "d"), (2, 1, "oldest"))
    with pytest.raises(RuntimeError):
        table.merge(update)
    assert sorted(map(tuple, table.snapshot().collect())) == [(1, 1, "a"), (2, 5, "b")]
    assert sorted((r.id, r.old and r.old.name) for r in table.changes(update).collect()) == [(1, "a"), (3, None)]
    for _ in range(2):
        table.merge(update)
        assert sorted(map(tuple, table.snapshot().collect())) == [(1, 2, "c"), (2, 5, "b"), (3, 1, "d")]


def test_small_batches_leave_large_runs_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"], ["version"], [])
    for i in range(2 * RUNS_PER_LEVEL + 1):
        table.merge(spark.range(3).selectExpr("id + %d as id" % (3 * i), "1 as version"))
    levels = [level for _, level in table._published()[1]]
    assert sorted(levels) == [0, 1, 1] and table.snapshot().count() == 3 * (2 * RUNS_PER_LEVEL + 1)


def test_stream_stopped_during_a_merge_resumes_without_loss(spark, small, tmp_path, monkeypatch):
    folder, _, num_paths, sub_paths = small
    root = str(tmp_path)
    _feed(num_paths, f"{root}/num-in", len(num_paths))
    _feed(sub_paths, f"{root}/sub-in", len(sub_paths))
    with monkeypatch.context() as patched:
        _stop_once(patched, 3)
        with pytest.raises(Exception, match="stopped"):
            latest.stream_latest_facts(*_streams(spark, root), f"{root}/state")
    result = latest.stream_latest_facts(*_streams(spark, root), f"{root}/state")
    want = queries.latest_facts(spark, folder)
    assert result.exceptAll(want).count() == 0 and want.exceptAll(result).count() == 0
