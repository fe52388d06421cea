"""Each job on small tables made up here, against a plain statement of its rules."""

import itertools
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from flockstat.llm import (boilerplate_lines, byte_pairs, exact_dedup, language_id, separator_scan,
                           shingle_join, source_mixing, token_codes, url_rules, vector_neighbours)
from flockstat.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, digest string, size long, part string"
ODD = [None, "", " \t ", "a", "a  b", "a\tb", "A b", "é 漢字 🙂", "a b", "<|endoftext|> x  y", "\u2028 \x1c\u3000 .", "don't  stop\n\n\n x"]


def docs(spark, texts, sources=("s",)):
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], "d", -1, "p") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_exact_duplicates(spark):
    rows = docs(spark, ODD + ["x"] * 30)
    rows = rows.unionByName(rows.where("doc_id = 3")).unionByName(rows.where("doc_id = 4").selectExpr(
        "cast(null as long) doc_id", *rows.columns[1:]))
    out = [r.asDict() for r in exact_dedup.exact_duplicates(rows).collect()]
    assert len(out) == len(ODD) + 32
    texts: dict = {}
    for r in rows.collect():
        texts.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = {i: (min(x for x in ids if x is not None), len(ids)) for ids in texts.values() for i in ids}
    assert all((r["keep_id"], r["group_size"]) == want[r["doc_id"]] for r in out)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in out)
    with pytest.raises(Exception, match="share a digest"):
        exact_dedup.exact_duplicates(rows, lambda text: text.substr(1, 1)).collect()


def test_small_groups_of_copies_merge_beside_a_large_one(spark):
    # Pairs are below a thousandth of the rows, and the last 500 rows are one text.
    rows = spark.range(3500).selectExpr("id doc_id", "case when id < 3000 then concat('t ', id % 1500) else 'same' end text")
    out = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(rows.repartition(6)).collect()}
    assert out == {i: (i % 1500, 2, i < 1500) if i < 3000 else (3000, 500, i == 3000) for i in range(3500)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    texts = [" ".join("w" * rng.randrange(0, 90)) for _ in range(300)] + ["word " * 5000, None]
    sources = [None, "b", "a", "Z", "é", "lone"]
    mixed = source_mixing.mix_sources(docs(spark, texts, sources)).collect()
    sizes = {s: sum(r["size"] for r in mixed if r.source == s) for s in sources}
    order = sorted(s for s in sources if s) + [None]
    weight, left = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(sizes.values())
    target, free = {}, set(order)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} or share
        free = free - full if full else set()
        left -= sum(2 * sizes[s] for s in full)
    for s in order:
        rows = [r for r in mixed if r.source == s]
        assert rows[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in rows) - target[s]) <= 1
    assert all(0 <= r.taken <= 2 * r["size"] and r.digest == "d" for r in mixed)
    again = source_mixing.repeated_documents(source_mixing.mix_sources(docs(spark, texts, sources)))
    assert again.columns == [c for c in DOCS.replace(",", "").split()[::2] if c != "size"]
    # Every document stays whole, as often as comes nearest to the words taken of it.
    want = {r.doc_id: (2 * r.taken + r["size"]) // (2 * r["size"]) for r in mixed if r["size"]}
    found = again.collect()
    assert all(r.text == texts[r.doc_id] for r in found)
    assert Counter(r.doc_id for r in found) == Counter({i: n for i, n in want.items() if n})


def test_mix_keeps_about_its_share_of_rows_without_an_id(spark):
    rows = docs(spark, [f"w{i} x y z" for i in range(400)]).selectExpr("cast(null as long) doc_id", "text", "source")
    out = source_mixing.repeated_documents(source_mixing.mix_sources(rows, budget=0.4))
    assert 120 <= out.count() <= 200 and out.where("text not like '% x y z'").count() == 0


def test_urls(spark):
    urls = ["http://a.Example.net/en/1", "http://a.example.net/de", "x://example.com/de/#t", None, "no url", "http://x.org/fr/",
            "http://net", "http://spam.shop.io/buy/1?q=2", "http://good.shop.io/buy/2", "http://fake.net.io/net/"]
    pages = spark.createDataFrame([(i, u, "host") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([(f"http://{h}.shop.io/buy/{i}", h == "spam") for i in range(40) for h in ("spam", "good")],
                                     "url string, blocked boolean")
    policy = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labelled, policy, min_confidence=0.9).collect()}
    assert out == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("a.example.net", "/de", "net/", "block"),
        2: ("example.com", "/de/", "example.com/de/", "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("x.org", "/fr/", "org/fr/", "allow"), 6: ("net", "", None, "allow"), 7: ("spam.shop.io", "/buy/1", None, "block"),
        8: ("good.shop.io", "/buy/2", None, "allow"), 9: ("fake.net.io", "/net/", None, "allow")}
    assert url_rules.judge_urls(pages, labelled.limit(0)).where("verdict = 'block'").count() == 0


def test_a_bad_host_is_blocked_in_a_large_table_too(spark):
    pages = spark.createDataFrame([(1, "http://bad.io/a"), (2, "http://good.io/a"), (3, "http://even.io/a")], "page_id long, url string")
    labelled = spark.range(8000).selectExpr(
        "concat('http://', case when id < 15 then 'bad' when id < 35 then 'even' else 'good' end, '.io/a') url",
        "id < 15 or (id < 35 and id % 5 < 3) blocked")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, labelled).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_long_paths_do_not_multiply_the_search(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(30)]
    same = [("http://bad.io/" + "/".join(words), True)] * 10
    # Each of these lacks another word, so that nearly all combinations are frequent.
    most = [("http://mixed.io/" + "/".join("x" + w for w in words if w != words[i % 30]), i % 8 > 0) for i in range(64)]
    labelled = spark.createDataFrame(same + most, "url string, blocked boolean")
    pages = spark.createDataFrame([(1, same[0][0]), (2, f"http://new.org/{words[3]}"), (3, "http://new.org/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, labelled).collect()} == {1: "block", 2: "block", 3: "allow"}


def best_confidence(own, labels, z=1.96):
    """For each set of tokens the highest confidence of a rule that fits it, from all combinations."""
    pages, blocked = Counter(), Counter()
    for tokens, bad in zip(own, labels):
        for n in range(1, len(tokens) + 1):
            for some in map(frozenset, itertools.combinations(sorted(tokens), n)):
                pages[some] += 1
                blocked[some] += bad

    def lowest(some):
        n, share = pages[some], blocked[some] / pages[some]
        return (share + z * z / (2 * n) - z * (share * (1 - share) / n + z * z / (4 * n * n)) ** 0.5) / (1 + z * z / n)

    rules = {some: blocked[some] / pages[some] for some in pages if blocked[some] >= 10 and lowest(some) >= 0.5}
    return [max((share for some, share in rules.items() if some <= tokens), default=None) for tokens in own]


def test_url_rules_match_brute_force(spark):
    rng = random.Random(4)
    urls = [f"http://{rng.choice('abc')}.{rng.choice('xyz')}/" + "/".join(rng.sample("pqrst", rng.randrange(4))) for _ in range(400)]
    # Two tokens together are bad, and a host is bad by itself.
    labels = [("p" in u and "q" in u) or (u[7] == "a" and rng.random() < 0.8) for u in urls]
    own = [frozenset(["host=" + u[7], "host=" + u[9], *("path=" + w for w in u[11:].split("/") if w)]) for u in urls]
    want = best_confidence(own, labels)
    out = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                               spark.createDataFrame(list(zip(urls, labels)), "url string, blocked boolean")).collect()
    assert {r.page_id: r.confidence for r in out} == pytest.approx(dict(enumerate(want)))
    assert all((r.verdict == "block") == (want[r.page_id] is not None) for r in out)
    assert 0 < sum(x is not None for x in want) < len(want)


def test_rules_of_long_urls_match_brute_force(spark):
    rng = random.Random(5)
    # Two words are bad together only; most other words of a URL go more with blocked pages than either.
    words = [rng.sample("abcdefghijkl", rng.choice((4, 9, 10))) for _ in range(150)]
    labels = [("a" in w and "b" in w) or ("a" not in w and "b" not in w and rng.random() < 0.9) for w in words]
    urls = ["http://h/" + "/".join(w) for w in words]
    want = best_confidence([frozenset(["host=h", *("path=" + x for x in w)]) for w in words], labels)
    out = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                               spark.createDataFrame(list(zip(urls, labels)), "url string, blocked boolean")).collect()
    assert {r.page_id: r.confidence for r in out} == pytest.approx(dict(enumerate(want)))


def test_bounds_of_the_search_lose_no_rule(spark):
    rng = random.Random(6)
    words = [rng.sample("abcdef", rng.randrange(1, 6)) for _ in range(200)]
    labelled = spark.createDataFrame([("http://h/" + "/".join(w), ("a" in w and "b" in w) or rng.random() < 0.3) for w in words],
                                     "url string, blocked boolean")
    whole, few, rare = ({(tuple(sorted(map(tuple, r.names))), r.confidence, r.support, r.token) for r in url_rules.mine_rules(
        labelled, 0.5, 10, **bounds).collect()} for bounds in ({}, {"combined": 3}, {"vocabulary": 2}))
    assert whole == few == rare and any(len(names) > 1 for names, *_ in whole)


def test_urls_of_an_empty_table_and_extra_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.io/b", "z", "z", "z")], "page_id long, url string, rule string, token string, own string")
    labelled = spark.createDataFrame([("http://a.io/b", True, 1, "z")] * 12, "url string, blocked boolean, page int, item string")
    assert url_rules.judge_urls(pages.limit(0), labelled).count() == 0
    assert [r.verdict for r in url_rules.judge_urls(pages, labelled).collect()] == ["block"]


def test_languages(spark):
    words = {"en": "the and with this that when", "de": "der und mit dass nicht wenn", "fr": "le avec une dans pour est",
             "es": "el con una para los pero"}
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=25)), lang) for k, lang in enumerate(list(words) * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 80"))
    odd = spark.createDataFrame([(200, None, "en"), (201, "12 !", "en"), (202, "", None)], table.schema)
    out = {r.doc_id: r for r in language_id.identify_language(table.unionByName(odd), model).collect()}
    assert all(out[k].lang_pred == lang and 0 <= out[k].score <= 1 for k, _, lang in rows)
    assert [out[k].lang_pred for k in (200, 201, 202)] == ["und"] * 3
    assert language_id.train(table.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify_language(table, None).collect()} == {"und"}


def test_language_sample_has_distinct_texts(spark):
    rows = spark.createDataFrame([(f"text {i % 50}", "en") for i in range(1500)], "text string, lang string")
    sample = [r.text for r in language_id.training_sample(rows, 20).collect()]
    assert len(sample) == len(set(sample)) == 20


def test_byte_pairs_match_the_tokenizers_library(spark, definition):
    from tokenizers import Tokenizer
    library, rng = Tokenizer.from_str(definition), random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\xa0", "a", "aaaa", " the", "'s", "É", "²", "!!", "<|endoftext|>", "\x1c", "漢", "🙂", "_", "\u3000", "\ufdd0", "\x00"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)] + ["ab " * 50_000]
    table = docs(spark, texts)
    out = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(table, definition), definition).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(out[i].ids, np.uint32).tolist() == ids, repr(text)
        assert out[i].text == library.decode(ids, skip_special_tokens=False)
    ours = token_codes.library_encoder(definition).encode(pa.array(texts))
    assert ours == [bytes(out[i].ids) for i in range(len(texts))]


def test_a_worker_keeps_no_pieces_after_its_task(definition):
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["some words", "more words"]})
    first, again = (list(byte_pairs.encoded(iter([batch]), definition))[0] for _ in range(2))
    assert first.equals(again)
    assert not byte_pairs._codec(definition)[1]._codes


def test_token_store(spark, definition):
    ids = np.random.default_rng(0).integers(0, 70_000, 5000).astype(np.uint32)
    ids[::3] %= 200
    codes, at = token_codes.TokenCodes(token_codes.split_levels(ids)), np.arange(4999, -1, -7)
    assert (codes.tokens(at) == ids[at]).all() and (codes.all() == ids).all()
    path = scratch_path(spark, "tokens")
    token_codes.write_tokens(docs(spark, ODD).repartition(5), path, definition)
    out = sorted(token_codes.document_digests(token_codes.read_segments(spark, path)).collect())
    start = 0
    for i, code in enumerate(token_codes.library_encoder(definition).encode(pa.array(ODD))):
        data = code + bytes(4)
        assert tuple(out[i]) == (i, start, len(data) // 4, zlib.crc32(data))
        start += len(data) // 4


def test_separators_across_blocks(spark, definition):
    blocks = [[1, 2, 9, 9], [3, 4, 5, 6], [7, 8, 1, 1], [9, 2, 9, 5]], [[9]], [[]], [[1, 2]]
    rows = [(f, b, np.array(ids, np.uint16).tobytes()) for f, file in enumerate(blocks) for b, ids in enumerate(file)]
    out = separator_scan.scan_separators(spark.createDataFrame(rows, "file int, block int, ids binary"), 9)
    assert sorted(map(tuple, out.collect())) == [
        (0, 0, 0, 2), (0, 1, 3, 0), (0, 2, 4, 8), (0, 3, 13, 1), (0, 4, 15, 1), (1, 0, 0, 0), (3, 0, 0, 2)]
    path = scratch_path(spark, "flat")
    separator_scan.write_flat_tokens(docs(spark, ODD), path, definition, 50256)
    found = {r.doc_id: r.n_tokens for r in separator_scan.named_counts(spark.read.parquet(path), 50256).collect()}
    assert found == {i: len(x) // 4 for i, x in enumerate(token_codes.library_encoder(definition, True).encode(pa.array(ODD)))}


def test_boilerplate_lines(spark):
    texts = [f"own {i}\n  Cookies? \n\nsite {i % 12}" + "\nrare" * (i % 12 < 9) for i in range(48)] + [None]
    out = {r.doc_id: r for r in boilerplate_lines.remove_shared_lines(docs(spark, texts, [f"s{i}" for i in range(12)])).collect()}
    assert all(out[i].text == texts[i].replace("\n  Cookies? ", "") and out[i].n_removed == 1 for i in range(48))
    assert (out[48].text, out[48].n_lines) == ("", 1)


def test_lines_on_few_and_many_sites_match_brute_force(spark):
    # Line k is on k sites: at a limit of 10, sketches decide alone below 7 and above 13.
    sites = {k: set(range(k)) for k in range(1, 41)}
    texts = ["\n".join(f"line {k} \n" for k in sites if i in sites[k]) for i in range(40)]
    out = boilerplate_lines.remove_shared_lines(docs(spark, texts, [f"s{i}" for i in range(40)]), min_sites=10).collect()
    for r in out:
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if not x.strip() or len(sites[int(x.split()[1])]) < 10]
        assert (r.text, r.n_lines, r.n_removed) == ("\n".join(kept), len(lines), len(lines) - len(kept))


@pytest.mark.parametrize("chunk", [shingle_join.CHUNK, 400])
def test_near_duplicates(spark, chunk):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(60)) for _ in range(4)]
    texts = list(ODD)
    for _ in range(120):  # edited copies, near and not so near
        words = rng.choice(base).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice("xyz") * 3
        texts.append(rng.choice([" ", "\n"]).join(words).upper())
    sets = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    out = shingle_join.near_duplicates(docs(spark, texts), chunk=chunk).collect()
    assert sorted(map(tuple, out)) == [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_shingles_travel_in_little_room(monkeypatch):
    rng = np.random.default_rng(2)
    tokens = np.unique(rng.integers(0, 1 << 48, 600_000, np.uint64))
    packs = [shingle_join._pack(tokens[:100_000]), shingle_join._pack(tokens[100_000:]), b""]
    assert (shingle_join._unpack(packs) == tokens).all()
    assert len(pa.compress(packs[1], "lz4_raw", asbytes=True)) < 5.5 * (len(tokens) - 100_000)
    # Texts hashed one by one have the shingles of texts hashed together.
    texts = pa.record_batch({"text": ["a b c d e f", None, "", "b c d e f g", "a b"]})
    monkeypatch.setattr(shingle_join, "HASHED", 1)
    assert (shingle_join._slice_shingles(texts, 5) == shingle_join.shingles(texts["text"], 5)).all()


def test_texts_that_share_an_id_keep_their_links(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcd"]
    rows = [(5, texts[0]), (5, texts[1]), (7, texts[0] + " end"), (8, texts[1] + " end"), (6, texts[2]), (9, texts[3]), (9, ""), (9, texts[3]),
            (3, texts[2] + " end"), (None, texts[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.component_id) for r in shingle_join.near_duplicates(table).collect())
    assert out == [(0, None), (3, 3), (5, 5), (5, 5), (6, 3), (7, 5), (8, 5), (9, 9), (9, 9), (9, 9)]


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 16))
    x[200:300] = x[:100] + 0.03 * rng.standard_normal((100, 16))
    x[300:360] = x[0] * rng.uniform(0.5, 2, (60, 1)) + 0.01 * rng.standard_normal((60, 16))
    x[360:370] = x[1] * 2
    rows = [(i, i % 2 if i < 100 else (i - 200) % 2 if i < 300 else 0, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None, x[0].tolist()), (401, 0, None), (402, 0, [0.0] * 16), (403, 0, [float("nan")] * 16), (404, 0, [None] * 16), (405, 0, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    out = {r.vec_id: r for r in vector_neighbours.near_vectors(table).collect()}
    unit, labels = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([r[1] for r in rows[:400]])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert len(out) == len(rows) and all(out[i].n_links == n for i, n in enumerate(linked.sum(axis=1)))
    assert all(out[i].n_links == 0 and out[i].kept and out[i].component_id == i for i in range(400, 406))


def check_groups(spark, x):
    """All links and groups of the vectors ``x`` against a comparison of all pairs."""
    table = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<double>")
    out = {r.vec_id: r for r in vector_neighbours.near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    group = np.arange(len(x))
    while (lower := np.where(linked, group, len(x)).min(axis=1)).tolist() != group.tolist():
        group = lower
    assert [out[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [out[i].component_id for i in range(len(x))] == group.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in out.values())


@pytest.mark.parametrize("cell", [1000, 7])
def test_chains_of_vectors_are_one_group(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_neighbours, "CELL", cell)
    turns = [0, 30, 10, 20]  # vec_id 0, 2, 3, 1 along the arc
    turns += [90 + 10 * k for k in np.random.default_rng(3).permutation(20)]
    check_groups(spark, np.array([[np.cos(np.radians(t)), np.sin(np.radians(t))] for t in turns]))


def test_links_between_dense_groups_are_found(spark):
    rng, turn = np.random.default_rng(4), np.radians(10)
    centres = np.zeros((3, 16))
    centres[:, 0], centres[:, 1] = np.cos([0, turn, 2 * turn]), np.sin([0, turn, 2 * turn])
    check_groups(spark, np.repeat(centres, 20, axis=0) + 0.001 * rng.standard_normal((60, 16)))


def test_audit_sees_lost_pairs_beside_a_dense_group(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((320, 32))
    x[:300] = x[0] + 0.001 * rng.standard_normal((300, 32))
    x[310:] = x[300:310] + 0.001 * rng.standard_normal((10, 32))
    # The group is whole, but none of the ten pairs has been found.
    rows = [(i, 0 if i < 300 else i, 0, bytearray((v / np.linalg.norm(v)).tobytes()), i < 300) for i, v in enumerate(x)]
    nodes = spark.createDataFrame(rows, "node long, component long, label int, vector binary, full boolean")
    share, missed = vector_neighbours._audit(nodes, few=8, sample=2000, threshold=0.98, seed=0)
    assert share == 0
    assert {tuple(sorted(r)) for r in missed.collect()} == {(i, i + 10) for i in range(300, 310)}


def test_empty_tables(spark, definition):
    none, path = docs(spark, ["x"]).limit(0), scratch_path(spark, "none")
    token_codes.write_tokens(none, path, definition)
    flat = scratch_path(spark, "flat")
    separator_scan.write_flat_tokens(none, flat, definition, 50256)
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    for out in (separator_scan.named_counts(spark.read.parquet(flat), 50256),
                exact_dedup.exact_duplicates(none), source_mixing.mix_sources(none), shingle_join.near_duplicates(none),
                boilerplate_lines.remove_shared_lines(none), byte_pairs.encode_texts(none, definition),
                token_codes.document_digests(token_codes.read_segments(spark, path)), vector_neighbours.near_vectors(vectors)):
        assert out.count() == 0
