"""Token alignment, fingerprints and hard negatives against brute force.

All texts and vectors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filingframe.llm import hard_negatives, nearest_neighbours, token_alignment
from filingframe.llm.fingerprints import containment, fingerprint

WORDS = [a + b for a in ("ba", "do", "ke", "li", "mu", "ra", "so", "ti") for b in ("n", "rd", "st", "ll", "mp", "x")]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


# ----- token alignment ---------------------------------------------------------

def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens])
    return [(end - len(t), end) for t, end in zip(tokens, ends)]


def test_alignment_matches_a_comparison_of_all_token_pairs(spark):
    texts = [None, "", " ", "a", "  two  spaces ", "▁ looks like a space", "<|endoftext|> <s> </s>", "größe 😀 漢字\x00\n\tz", "x" * 700,
             "tokenization of internationalized words", prose(1, 80), prose(1, 80), prose(2, 30)]
    a_model = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as a_file, open(vocabulary("piece_bpe_32k.model"), "rb") as b_file:
        token_bytes = token_alignment.TokenAligner(a_file.read(), b_file.read()).bytes
    want, links = [], []
    for text in texts:
        a = a_model.encode(f" {text}" if text else "", add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes, b_bytes = ([token_bytes[side][i].as_py() for i in ids] for side, ids in enumerate((a, b)))
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            want.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links.append([(i, j) for i, x in zip(a, a_spans) for j, y in zip(b, b_spans) if x[0] < y[1] and y[0] < x[1]])
        cuts, groups, start = sorted({e for _, e in a_spans} & {e for _, e in b_spans}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, own) if start < e <= cut) for ids, own in ((a, a_spans), (b, b_spans))))
            start = cut
        want.append((len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    want = [(i, *row, sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own)) for i, (row, own) in enumerate(zip(want, links))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    got = token_alignment.align_tokens(table, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    assert sorted(map(tuple, got.collect())) == want
    assert token_alignment.align_tokens(table.limit(0), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0


# ----- fingerprints --------------------------------------------------------------

def test_fingerprints_measure_shared_text(spark):
    base, other = prose(3, 2000), prose(4, 2000)
    rows = {"same": (base, base), "moved": (base, f"some words before. {base}"), "half": (base, base[: len(base) // 2] + other[: len(base) // 2]),
            "other": (base, other), "part": (base, base[2500:7500]), "empty": ("", None), "one empty": ("", base),
            "long": ("ü" * 300_000, "ü" * 300_000)}
    table = spark.createDataFrame([(k, *v) for k, v in rows.items()], "kind string, a string, b string")
    prints = table.select("kind", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    got = {r.kind: r for r in prints.withColumn("near", containment("a", "b")).collect()}
    assert got["same"].a == got["same"].b and got["same"].near == got["long"].near == got["empty"].near == 1
    assert got["moved"].near > 0.95 and 0.4 < got["half"].near < 0.6 and got["part"].near > 0.9
    assert got["other"].near < 0.05 and got["one empty"].near == 0
    assert got["empty"].a == got["empty"].b == ""
    assert prints.limit(0).count() == 0


# ----- hard negatives --------------------------------------------------------------

def brute_negatives(rows, is_anchor):
    scaled = {(i, label, tuple(int(np.floor(256 * float(x))) for x in vector)) for i, label, vector in rows}
    out = []
    for i, label, anchor in (r for r in scaled if is_anchor(r[0])):
        scored = sorted((-sum(a * b for a, b in zip(anchor, vector)), j, other) for j, other, vector in scaled if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, j) for s, j, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            out += [(i, positive, rank, j, -score, -s) for rank, (s, j) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 5)
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(6, 8))
    rows = [(i, i % 4, [float(np.float32(x)) for x in centres[i % 6] + random_.normal(size=8) / 2]) for i in range(600)]
    rows += [(1000 + i, i % 4, rows[0][2]) for i in range(30)]  # ties
    rows += [(2000, 1, [0.0] * 8), (2010, 2, [-x for x in rows[5][2]])]
    odd = [(3000, None, rows[1][2]), (None, 1, rows[1][2]), (3001, 1, None), (3002, 1, []), (3003, 1, [1.0]),
           (3004, 1, [float("nan")] * 8), (3005, 1, [float("inf")] * 8), (3010, 1, [None] * 8), *rows[:7]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, block string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_neighbour_search_does_not_broadcast_vectors(spark, capsys):
    random_ = np.random.default_rng(3)
    rows = [(i, i % 2, [float(x) for x in random_.normal(size=4)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, label long, embedding array<float>")
    found = nearest_neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), 3)
    assert found.collect()
    found.explain()  # the plan that was run
    plan = capsys.readouterr().out
    assert "SortMergeJoin [leaf#" in plan and "BroadcastHashJoin [leaf#" not in plan


def test_hard_negative_search_does_not_broadcast_vectors(spark, capsys):
    random_ = np.random.default_rng(3)
    rows = [(i, i % 2, [float(x) for x in random_.normal(size=4)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, label long, embedding array<float>")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.collect()
    found.explain()  # the plan that was run
    plan = capsys.readouterr().out
    assert "SortMergeJoin [block#" in plan and "BroadcastHashJoin [block#" not in plan


def test_threshold_search_stops_before_it_has_seen_all_rows():
    random_ = np.random.default_rng(5)
    matrix = np.round(random_.pareto(1.5, size=(4000, 3)) * 100).astype(np.int64)
    anchor = np.array([3, 1, 2])
    lists = np.argsort(matrix, axis=0, kind="stable")
    window = np.array([[-(1 << 62), 1 << 62]])
    scores = hard_negatives.threshold_search(anchor, matrix, lists, np.ones(4000, dtype=bool), window, np.array([-(1 << 62)]), 10)
    assert (scores == -(1 << 62)).sum() > 2000
    assert sorted(scores)[-10:] == sorted(matrix @ anchor)[-10:]
