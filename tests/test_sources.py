"""File readers and writers on small inputs the tests write themselves."""

import zipfile
from decimal import Decimal

import pytest

from filingframe.operators.industries import industry_ranges, range_issues

NUM_A = ["adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg", "value", "footnote"]
NUM_B = ["value", "extra", "uom", "qtrs", "ddate", "version", "tag", "adsh", "coreg", "segments"]


def _tsv(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = ["\t".join(header)] + ["\t".join(r) for r in rows]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def _num_rows(order, rows):
    return [[r.get(c, "") for c in order] for r in rows]


ROW1 = {"adsh": "a1", "tag": "Assets", "version": "us-gaap/2019", "ddate": "20191231", "qtrs": "0",
        "uom": "USD", "segments": "", "coreg": "", "value": "100.5", "footnote": "", "extra": "x"}
ROW2 = dict(ROW1, adsh="a2", segments=" ", value="abc", ddate="2019x231")


@pytest.fixture
def raw(tmp_path):
    root = tmp_path / "raw"
    _tsv(root / "2020_Q1" / "num.txt", NUM_A, _num_rows(NUM_A, [ROW1, ROW1]))
    _tsv(root / "2020_Q2" / "num.txt", NUM_B, _num_rows(NUM_B, [ROW2]))
    sub_h = ["adsh", "cik", "name", "sic", "form", "period", "filed", "prevrpt"]
    _tsv(root / "2020_Q1" / "sub.txt", sub_h, [["a1", "1", "ACME ", "0100", "10-K", "20191231", "20200215", "0"]])
    _tsv(root / "2020_Q2" / "sub.txt", list(reversed(sub_h)),
         [list(reversed(["a2", "2", "B", "3571.0", "10-K", "20191231", "20200415", "0"]))])
    (root / "notes.txt").write_text("stray file\n")
    (root / "misc").mkdir()
    return str(root)


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, body in members.items():
            zf.writestr(name, body)


def test_code_texts_and_impossible_dates(spark):
    from filingframe.functions import industry_code, period_date, period_year
    codes = spark.createDataFrame([("0100",), ("3571.0",), (" 3571",), ("abc",), ("",), ("35.5",),
                                   ("99999999999",), (None,)], "sic string")
    got = [r[0] for r in codes.select(industry_code("sic")).collect()]
    assert got == [100, 3571, 3571, None, None, None, None, None]
    dates = spark.createDataFrame([(20200231,), (20200229,), (20190631,)], "ddate int")
    rows = dates.select(period_year("ddate"), period_date("ddate")).collect()
    assert [r[0] for r in rows] == ["2020", "2020", "2019"]
    assert [r[1] is None for r in rows] == [True, False, True]
