"""Word-based operators against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tokenpulse.llm import decontamination, license_scan, near_duplicates, quality_rules, repeated_passages, storage
from tokenpulse.llm.components import components
from tokenpulse.llm.skew import join_summary
from tokenpulse.llm.words import read_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    """Made-up texts: near copies with small edits, shared passages, and odd ones."""
    pick = random.Random(5)
    word = lambda: pick.choice("abcdefghijklmnopqrst") * pick.randint(1, 3)
    base = [" ".join(word() for _ in range(n)) for n in (3, 5, 8, 20, 60, 150, 300)]
    out = [None, "", " \n\t ", "one", "Ünï wörds here", "x " * 3000, "a b\nc d\n\nc d\na b", "  \x1c odd\r\nbreaks " * 9]
    for _ in range(250):
        words = pick.choice(base).split()
        for _ in range(pick.choice([0, 0, 1, 2, 4])):
            k = pick.randrange(len(words) + 1)
            words[k : k + pick.randint(0, 2)] = pick.choices("uvwxyZ", k=pick.randint(0, 2))
        out.append(pick.choice([" ", "\n", "  "]).join(words))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = texts()
    docs = spark.createDataFrame(list(rows.items()), SCHEMA).repartition(3)
    # Other columns may bear any name, also those of results.
    return rows, docs.withColumns({"n_words": F.lit("other"), "spans": F.lit(None), "failed": F.lit(1), "component_id": F.lit(0)})


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    times = Counter(tuple(words[k : k + 5]) for k in range(n - 4))
    repeated = {j for k in range(n - 4) if times[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = n < 10 or 100 * len(repeated) > 20 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures(corpus):
    rows, docs = corpus
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules.document_quality(docs).collect()}
    assert got == {k: quality(t) for k, t in rows.items()}


def test_policies_read_the_ledger(corpus):
    _, docs = corpus
    ledger = quality_rules.ledger(docs)
    failed = Counter(r.failed for r in ledger.collect())
    mask = quality_rules.policy_mask("web-1")
    kept = sum(n for bits, n in failed.items() if not bits & mask)
    assert quality_rules.keep_passing(docs).count() == kept
    assert quality_rules.keep_passing(docs).columns == docs.columns
    for r in quality_rules.ablations(ledger, "web-1").collect():
        bit = quality_rules.BIT[r.rule]
        assert r.n_failed == sum(n for bits, n in failed.items() if bits & bit)
        assert r.n_only_this == sum(n for bits, n in failed.items() if bits & mask == bit)


def groups(rows):
    """Shingle counts and the smallest id linked, by comparing all pairs that share a shingle."""
    sets, holders, root = {}, defaultdict(list), {k: k for k in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, text in rows.items():
        words = WORD.findall(lower(text))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        common = Counter(other for s in sets[k] for other in holders[s])
        for other, n in common.items():
            if 100 * n >= 80 * (len(sets[k]) + len(sets[other]) - n):
                a, b = find(k), find(other)
                root[max(a, b)] = min(a, b)
        for s in sets[k]:
            holders[s].append(k)
    return {k: (len(sets[k]), find(k)) for k in rows}


@pytest.mark.parametrize(("group_docs", "group_shingles"), [(2000, 1_000_000), (5, 1_000_000), (2000, 200)])
def test_near_duplicates(corpus, group_docs, group_shingles):
    rows, docs = corpus
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, group_docs, group_shingles).collect()}
    assert got == groups(rows)


@pytest.mark.parametrize("max_rows", [100, 1])
def test_frequent_keys_join_like_others(spark, max_rows):
    rows = spark.createDataFrame([(k % 3 if k % 2 else 0, k) for k in range(40)] + [(None, 40), (9, 41)], "key int, row int")
    summary = rows.where("key is not null").groupBy("key").count().where("count > 1").withColumnRenamed("count", "times")
    plain = sorted(map(tuple, rows.join(summary, ["key"]).collect()))
    assert sorted(map(tuple, join_summary(rows, summary, ["key"], max_rows, frequent=10).collect())) == plain
    assert len({key for key, *_ in plain}) == 3


def test_one_of_each_group_stays(corpus):
    rows, docs = corpus
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, (_, first) in groups(rows).items() if k == first}


def test_components_of_random_graphs(spark):
    pick = random.Random(2)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(180)] + [(None, 4), (7, None)]
    edges += [(k, k + 1) for k in range(400, 460)]  # a long chain
    root = list(range(500))
    for a, b in edges:
        if a is not None and b is not None:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()}
    assert [got.get(k, k) for k in range(500)] == root


def passages(rows):
    """Words left after removing windows of 13 that a smaller id has."""
    first, out = {}, {}
    words = {k: WORD.findall(t or "") for k, t in rows.items()}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i : i + 13]), k)
    for k, w in words.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < k for j in range(i, i + 13)}
        out[k] = (len(w), [x for i, x in enumerate(w) if i not in gone])
    return out


def test_repeated_passages(corpus):
    rows, docs = corpus
    want = passages(rows)
    digest = lambda words: hashlib.sha256(" ".join(words).encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.passage_digests(docs).collect()}
    assert got == {k: (n, n - len(kept), digest(kept)) for k, (n, kept) in want.items()}
    cut = repeated_passages.remove_repeated(docs)
    assert cut.columns == docs.columns
    for r in cut.collect():
        assert WORD.findall(r.text or "") == want[r.doc_id][1]
        if want[r.doc_id][0] == len(want[r.doc_id][1]):
            assert r.text == rows[r.doc_id]


ITEMS = {1: "b " * 20, 2: "Short item", 3: None, 4: "...", 5: " ".join(f"w{k}" for k in range(30)), 6: "short, ITEM"}


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_contamination(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    passage = " ".join(f"W{k}" for k in range(8, 25))
    rows = {
        1: f"clean words {passage} and more", 2: "a short -- item!", 3: None, 4: "", 5: "shortitem short", 6: "b " * 12, 7: "B, b; " * 9,
        8: f"{'filler ' * 400}{passage}", 9: "é w8 w9", 10: passage + " short item",
    }
    windows = defaultdict(set)
    for item, text in ITEMS.items():
        w = BENCHMARK_WORD.findall(lower(text))
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k : k + size])].add(str(item))

    def plain(text):
        w, hit, items = BENCHMARK_WORD.findall(lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    items |= found
                    hit |= set(range(k, k + size))
        names = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        return len(w), len(hit), len(items), names, 0 < len(w) <= 20 * len(hit)

    # Ids may be missing or repeated, with the same text or another; other columns may bear any name.
    rows = [*rows.items(), (1, rows[1]), (1, "clean"), (None, "clean"), (None, "clean"), (None, rows[2])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], f"{SCHEMA}, digest int")
    benchmark = spark.createDataFrame([(*r, "x") for r in ITEMS.items()], "item_id bigint, text string, id string")
    got = Counter(tuple(r)[:6] for r in decontamination.contamination(docs, benchmark).collect())
    assert got == Counter((k, *plain(t)) for k, t in rows)
    left = Counter(tuple(r) for r in decontamination.remove_contaminated(docs, benchmark).collect())
    assert left == Counter((k, t, 0) for k, t in rows if not plain(t)[4])


def test_benchmark_blocks_are_written_by_tasks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1000)
    items = {str(k): f"item {k} " * (1 + k % 9) for k in range(300)} | {"long": "word " * 500}
    table = spark.createDataFrame([*items.items(), (None, "x"), ("y", None)], "item_id string, text string")
    uri = storage.new_folder(spark, "test-blocks")
    names = decontamination.write_blocks(table, uri)
    blocks = [decontamination.read_block(uri, name) for name in names]
    assert sorted((k, t.decode()) for block in blocks for k, t in block) == sorted(items.items())
    assert len(blocks) > 5 and all(len(b) == 1 or sum(len(t) for _, t in b) <= 1000 for b in blocks)


def test_contaminated_spans_point_into_the_original(spark):
    text = "é Up: SHORT,  item? x short item"
    docs, benchmark = spark.createDataFrame([(1, text), (2, "x")], SCHEMA), spark.createDataFrame([("a", "Short item")], "item_id string, text string")
    found = {r.doc_id: [text[a:b] for a, b in r.spans] for r in decontamination.contamination(docs, benchmark).collect()}
    assert found == {1: ["SHORT,  item", "short item"], 2: []}


def test_license_notices(spark):
    mit = license_scan.NOTICES["MIT"][1]
    opening = mit[: mit.index("conditions:") + len("conditions:")]
    changed = mit.replace("free of charge", "wholly free of any charge").replace("merge, ", "")
    rows = {
        1: f"é intro.\nReleased under the MIT License.\n{'more ' * 30}licensed UNDER the apache license version 2.0!",
        2: f"start {changed} end",
        3: "Licensed under the terms of the club.",
        4: None,
        5: "",
        6: "Licensed under CC BY-NC 4.0. " * 2,
        7: opening[: len(opening) // 2],
    }
    got = {r.doc_id: r.licenses for r in license_scan.scan_licenses(spark.createDataFrame(list(rows.items()), SCHEMA)).collect()}
    found = {k: [m.license for m in v] for k, v in got.items()}
    assert found == {1: ["MIT", "Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["CC-BY-NC-4.0"] * 2, 7: []}
    assert rows[1][got[1][0].start : got[1][0].end] == "Released under the MIT License"
    assert 0.9 < got[2][0].coverage < 1 and rows[2][got[2][0].start :].startswith("Permission is")


def longest_common(a: list[str], b: list[str]) -> int:
    """Number of words in the longest word sequence that both have."""
    above = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for k, y in enumerate(b):
            row.append(above[k] + 1 if x == y else max(row[k], above[k + 1]))
        above = row
    return above[-1]


def test_licenses_against_plain_comparison(spark):
    pick = random.Random(11)
    # Made-up notices and texts; fillers share no word with the notices.
    notices = {name: [f"{name}{pick.randrange(90)}" for _ in range(60)] for name in ("aa", "bb", "cc")}
    filler = lambda n: [f"zz{pick.randrange(500)}" for _ in range(n)]
    docs, want = {}, {}
    for doc in range(60):
        words, want[doc] = filler(pick.randint(0, 80)), []
        for _ in range(pick.randint(0, 5)):
            name = pick.choice(list(notices))
            part = list(notices[name])
            for _ in range(pick.choice([0, 0, 1, 3, 5])):
                part[pick.randrange(1, 59)] = filler(1)[0]
            counts = {other: longest_common(text, part) / len(text) for other, text in notices.items()}
            assert max(counts, key=counts.get) == name
            start = len(" ".join([*words, ""]))
            words += part
            want[doc].append((name, round(counts[name], 9), start, len(" ".join(words))))
            words += filler(pick.randint(60, 90))
        docs[doc] = " ".join(words)
    # One text repeats a notice thousands of times.
    docs[60] = " ".join([*notices["aa"], *filler(30)] * 3000)
    rows = license_scan.scan_licenses(spark.createDataFrame(list(docs.items()), SCHEMA), {k: (" ".join(v),) for k, v in notices.items()})
    got = {r.doc_id: [(m.license, round(m.coverage, 9), m.start, m.end) for m in r.licenses] for r in rows.collect()}
    assert [m[:2] for m in got.pop(60)] == [("aa", 1.0)] * 3000
    assert got == want


def test_whole_licenses_and_their_parts(spark):
    mit, bsd = license_scan.NOTICES["MIT"][1], license_scan.NOTICES["BSD-3-Clause"][0]
    opening, _, later = mit.partition("conditions:")
    cases = [mit, opening, later, bsd, bsd.partition("met:")[0], f"{mit}\n{bsd}"]
    docs = spark.createDataFrame([(k, f"Before.\n{text}") for k, text in enumerate(cases)], SCHEMA)
    got = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs).collect()}
    names = [[m.license for m in got[k]] for k in range(len(cases))]
    variants = ["BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"]
    assert names == [["MIT"], ["MIT"], ["MIT"], ["BSD-3-Clause"], variants, ["MIT", "BSD-3-Clause"]]
    assert got[0][0].coverage == got[3][0].coverage == 1
    assert 0.3 < got[1][0].coverage < 0.5 < got[2][0].coverage < 0.7
    assert f"Before.\n{mit}"[got[0][0].start : got[0][0].end].endswith("DEALINGS IN THE SOFTWARE")


def test_sibling_licenses_are_told_apart(spark):
    rows = {
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
        "CC-BY-3.0": "Licensed under CC BY 3.0.",
        "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        None: "This work is licensed under the GNU Imaginary General Public License, version 3.",
    }
    notices = [(name, text.replace("{", "").replace("}", "")) for name, group in license_scan.NOTICES.items() for text in group]
    cases = dict(enumerate([*rows.items(), *notices]))
    docs = spark.createDataFrame([(k, f"Before. {text} After.") for k, (_, text) in cases.items()], SCHEMA)
    got = {r.doc_id: [m.license for m in r.licenses] for r in license_scan.scan_licenses(docs).collect()}
    assert got == {k: [name] if name else [] for k, (name, _) in cases.items()}


@pytest.mark.parametrize(
    "apply",
    [
        quality_rules.document_quality, quality_rules.keep_passing, near_duplicates.near_duplicates, near_duplicates.keep_one,
        repeated_passages.passage_digests, repeated_passages.remove_repeated, license_scan.scan_licenses,
        lambda docs: decontamination.contamination(docs, docs.withColumnRenamed("doc_id", "item_id")),
    ],
)
def test_empty_tables(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_words_built_to_collide_differ():
    # Thue-Morse strings and their complements have equal polynomial hashes modulo powers of two.
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    pair = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    assert len(set(read_words(pa.array(pair)).hash.tolist())) == 2
