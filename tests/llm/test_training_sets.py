"""Filter audit, hard negatives and packing on small tables made up here, against all their rules in plain Python."""

import os
import random
import re
from collections import defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from flockstat.llm import filter_audit, hard_negatives, sequence_packing

DOCS = "doc_id long, text string, source string, part string, failed int, ids string, label string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 99, "x", "x") for i, t, s in rows], DOCS)


def failures(text, is_copy):
    """The audit's five conditions, as plainly as they can be put."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": is_copy}


def test_every_step_of_every_order(spark):
    rng = random.Random(1)
    texts = [None, "", "", " ", "É" * 20 + "A", "\x1c#"]
    for _ in range(150):
        words = [rng.choice("abcdefgh") * rng.randrange(1, rng.choice([3, 40])) for _ in range(rng.choice([10, 49, 50, 80]))]
        words += rng.choice([[], ["$1"], ["ABCDEFGHIJKLMNOPQRSTUVWXYZ"]])
        texts.append(rng.choice(" \n\x0b").join(words))
    texts += rng.sample(texts, 60)
    rows = [(i, t, rng.choice([None, "", "s1", "s2"])) for i, t in enumerate(texts)] + [(None, "", "s1")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 200, 2)] + [(0, 1, 1), (None, 1, 1)]
    good, toxic = ({r[0] for r in labels if r[0] is not None and r[k] == 1} for k in (1, 2))

    parts = defaultdict(list)
    for i, t, s in rows:
        copy = any(j is not None and (i is None or j < i) and (u or "") == (t or "") for j, u, _ in rows)
        parts[s or ""].append((i, {f for f, fails in failures(t or "", copy).items() if fails}))
    want, shapley = {}, defaultdict(int)
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone, left = [m for m in left if f in m[1]], [m for m in left if f not in m[1]]
                shapley[part, f] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in m[1] for m in members) - len(gone), sum(m[1] == {f} for m in members),
                    sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone))
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    out = filter_audit.audit_filters(docs(spark, rows), table).collect()
    assert len(out) == len(want) == 3 * 600
    assert all(tuple(r[3:9]) == want[tuple(r[:3])] and r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in out)
    assert filter_audit.audit_filters(docs(spark, rows).limit(0), table).count() == 0


def test_bits_are_counted_by_place():
    words = np.random.default_rng(0).integers(0, 1 << 32, (3, 1001), np.uint32)
    assert (filter_audit.positional_popcount(words) == (words[..., None] >> np.arange(32) & 1).sum(axis=1)).all()


def test_words_of_a_long_text_are_counted_in_blocks(monkeypatch):
    text = b"one two  two\n" * 50 + b"x" * 100
    monkeypatch.setattr(filter_audit.word_blocks, "__defaults__", (7,))
    assert filter_audit.count_words(text) == (151, 3)


@pytest.mark.parametrize("slices", [1, 5])
def test_hard_negatives(spark, monkeypatch, slices):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    monkeypatch.setattr(hard_negatives, "SLICE", 1000 // slices)
    centres = rng.standard_normal((12, 8))
    x = (centres[rng.integers(0, 12, 600)] + 0.3 * rng.standard_normal((600, 8))) * rng.uniform(0.2, 2, (600, 1))
    x[500:560] = x[0]  # many ties
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(x)] + [(600, 7, x[3].tolist()), (620, 1, [0.0] * 8)]
    odd = [(640, None, x[0].tolist()), (641, 1, None), (642, 1, [None] * 8), (643, 1, [float("nan")] * 8), (644, 1, [float("inf")] * 8),
           (None, 1, x[0].tolist()), (5, 9, x[1].tolist()), (660, 0, []), (661, 0, [1.0])]
    schema = "vec_id long, label int, embedding array<double>"
    table = spark.createDataFrame(rows + odd, schema).selectExpr("*", "'x' score", "'x' cluster", "'x' anchor")
    out = sorted(map(tuple, hard_negatives.hard_negatives(table, table.vec_id % 20 == 0, 3, 4).collect()))

    rows += [(660, 0, [0.0] * 8), (661, 0, [1.0] + [0.0] * 7)]
    whole, want = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows], []
    for a, label, v in whole:
        if a % 20 == 0:
            ranked = sorted((-int(v @ w), i, other == label) for i, other, w in whole if i != a)
            for top, p, _ in [r for r in ranked if r[2]][:3]:
                below = [r for r in ranked if not r[2] and -80 * top <= -100 * r[0] <= -100 * top][:4]
                want += [(a, p, k, n, -top, -score) for k, (score, n, _) in enumerate(below, 1)]
    assert out == sorted(want) and len(out) > 100
    none = spark.createDataFrame([], schema)
    assert hard_negatives.hard_negatives(none, none.vec_id % 2 == 0).count() == 0


def test_a_walk_ends_before_its_list():
    rng = np.random.default_rng(3)
    near = np.eye(8)[0] * 100 + rng.standard_normal((50, 8))
    candidates = np.concatenate([near, rng.standard_normal((5000, 8))])
    listed = hard_negatives.SharedList(np.arange(5050), np.zeros(5050), candidates, np.eye(8)[0], 0.1)
    every = np.full(1, np.inf)
    listed.labels[listed.order[hard_negatives.STEP:]] = 1  # would be a mismatch, if it were read
    listed.vectors[listed.order[hard_negatives.STEP:]] = np.nan
    entry, found, score = hard_negatives.walk(listed, np.array([-1]), np.zeros(1), near[:1],
                                              hard_negatives.Wanted(np.zeros(1, int), -every, every), True, 5)
    assert found.tolist() == np.argsort(-(near @ near[0]), kind="stable")[:5].tolist()


def test_windows_cost_least():
    rng = random.Random(4)
    for _ in range(200):
        size, places = 16, [0]
        for _ in range(rng.randrange(1, 40)):
            places.append(places[-1] + rng.randrange(1, size + 1))
        prices, each, cost = [rng.randrange(5) for _ in places], rng.randrange(4), [0]
        for j in range(1, len(places)):
            cost.append(prices[j] + each + min(cost[i] + sequence_packing.padding(places[j] - places[i], size)
                                               for i in range(j) if places[j] - places[i] <= size))
        ends = sequence_packing.cheapest_windows(np.array(places), prices, size, each)
        total = sum(sequence_packing.padding(b - a, size) + prices[places.index(b)] + each for a, b in zip([0, *ends], ends))
        assert (ends[-1], total) == (places[-1], cost[-1])


@pytest.mark.parametrize("horizon", [sequence_packing.HORIZON, 300])
def test_packing_keeps_every_token(spark, monkeypatch, horizon):
    from tokenizers import Tokenizer
    monkeypatch.setattr(sequence_packing, "HORIZON", horizon)
    monkeypatch.setattr(sequence_packing, "SLICE", 2000)
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    library, rng = Tokenizer.from_str(definition), random.Random(5)
    texts = [None, "", " \n", "É é 'S don't 12 3.5 U.S.", "x<|endoftext|>y \x1c　 漢字 🙂", "long " * 3000 + "w" * 3000]
    texts += [" ".join(rng.choices(["one", "Two.", "three,", "\n\n", "four!", '"'], k=rng.randrange(60))) for _ in range(200)]
    rows = docs(spark, list(zip([*range(len(texts) - 1), None], texts, texts))).repartition(3)
    out = sequence_packing.pack_documents(rows, definition, size=128).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for name, text in zip([*range(len(texts) - 1), None], texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces, start = sorted(documents[name], key=lambda r: r.start), 0
        for r in pieces:
            assert (r.start, r.doc_tokens) == (start, len(ids))
            start += len(r.ids) // 4
        assert np.frombuffer(b"".join(bytes(r.ids) for r in pieces), np.uint32).tolist() == ids, repr(text)
    padded = 0
    for pieces in sequences.values():
        length = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == length
            length += len(r.ids) // 4
        assert length <= 128
        padded += sequence_packing.padding(length, 128)
    assert padded < 0.05 * sum(len(r.ids) // 4 for r in out)
    assert sequence_packing.pack_documents(rows.limit(0), definition).count() == 0
