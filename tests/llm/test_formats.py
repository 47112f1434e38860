"""Tokens, packing, files and chat formatting: exact round trips and plain versions."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tokenpulse.llm import packing, storage, token_counts, token_files, web_archive
from tokenpulse.llm.chat_format import conversation_digests, format_conversations
from tokenpulse.llm.encoder import Encoder, encoder, read_definition
from tokenpulse.llm.queries import tokenizer_path

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def texts():
    """Made-up texts of odd characters, and some longer ones."""
    pick = random.Random(1)
    parts = [*"ab'sTt 1 2.,~\n\t  éß\u00a0\u3000\x1c\x85İΣς中\u0301<|>\r\x0b\0", "  ", "'ll", "<|endoftext|>", " the", " of.", "\n\n"]
    out = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(300)]
    return [*out, "", "word " * 3000, "Some plain text, twice.\nSome plain text, twice."]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def direct(name):
    """Ids of a text by one call of the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("cached", [1000, 10])
def test_encoding_by_words_equals_whole_texts(name, cached, monkeypatch):
    monkeypatch.setattr("tokenpulse.llm.encoder.CACHED_WORDS", cached)
    code, ids = Encoder(read_definition(tokenizer_path(name))), direct(name)
    for part in (texts()[:150], texts()[100:]):
        got = code.encode([t.encode() for t in part])
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == [ids(t) for t in part]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k - 50, t) for k, t in enumerate([None, *texts()])]
    random.Random(3).shuffle(rows)
    return dict(rows), spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)


def test_token_files_read_back(spark, docs):
    rows, table = docs
    uri, ids = storage.new_folder(spark, "test-ids"), direct(TOKENIZERS[0])
    manifest = token_files.write_token_files(table, uri, read_definition(tokenizer_path(TOKENIZERS[0])), end_id=2)
    want, start = {}, 0
    for k in sorted(rows):
        found = [*ids(rows[k]), 2]
        want[k] = (start, len(found), crc(found))
        start += len(found)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(manifest, uri).collect()} == want
    shard = token_files.Shard(uri, manifest.orderBy("shard").first().shard)
    for k in (0, len(shard) // 2, len(shard) - 1):
        doc, found = shard.document(k)
        assert found.tolist() == [*ids(rows[doc]), 2]


def test_token_files_of_repeated_and_missing_ids(spark):
    rows = [(7, "a b", 0), (None, "c", 0), (7, "a b", 0), (3, None, 0), (None, "d e", 0)]
    uri, ids = storage.new_folder(spark, "test-ids"), direct(TOKENIZERS[0])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int")
    manifest = token_files.write_token_files(docs, uri, read_definition(tokenizer_path(TOKENIZERS[0])), end_id=2)
    found = token_files.read_token_files(manifest, uri).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 3, 7, 7]
    assert sorted(r.ids_crc32 for r in found) == sorted(crc([*ids(t), 2]) for _, t, _ in rows)


@pytest.mark.parametrize("top", [1, 40, 10**6, 2**40])
def test_elias_fano(top):
    values = np.sort(np.random.default_rng(top).integers(0, top, 3000))
    coded = token_files.EliasFano.of(values)
    assert coded.all().tolist() == values.tolist()
    assert all(coded.select(k) == values[k] for k in (0, 1, 255, 256, 257, 1999, 2999))
    space = 8 * (coded.low.nbytes + coded.high.nbytes) / len(values)
    assert space <= 3 + max(0, np.log2(top / len(values)))
    with pytest.raises(IndexError):
        coded.select(3000)


def test_packing_places_every_id_once(docs):
    rows, table = docs
    ids, length = direct(TOKENIZERS[1]), 64
    pieces = packing.pack(table, read_definition(tokenizer_path(TOKENIZERS[1])), end_id=0, length=length).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert set(by_doc) == set(rows)
    for k, parts in by_doc.items():
        found, at = [*ids(rows[k]), 0], 0
        for p in sorted(parts, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(found), crc(found[at : at + p.length]))
            at += p.length
        assert at == len(found)
    short = 0
    for parts in by_sequence.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
        short += at < length
    assert short <= len({s // packing.SEQUENCES_PER_PARTITION for s in by_sequence})  # one a partition


def test_vectors_know_whole_words_without_case():
    same = packing.document_vectors(pa.array(["Some Plain WORDS here", "some plain words here"]))
    assert (same[0] == same[1]).all()
    # Words that differ only after their first eight bytes.
    long = packing.document_vectors(pa.array([f"{start}{k}" for start in ("преобразование", "transformation") for k in range(20)]))
    assert len(np.unique(long[:20], axis=0)) > 1 and len(np.unique(long[20:], axis=0)) > 1


def test_hilbert_curve_steps_to_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1).max() == 1


def test_word_pieces_are_the_longest_matches(docs):
    rows, table = docs
    vocabulary = token_counts.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    known = set(vocabulary)

    def plain(text):
        n, at = 0, 0
        while at < len(text):
            end = next((e for e in range(len(text), at, -1) if text[at:e] in known), None)
            n, at = (n + 1, end) if end else (n + len(text[at].encode()), at + 1)
        return n

    got = {r.doc_id: (r.n_words, r.n_pieces) for r in token_counts.token_counts(table, vocabulary).collect()}
    words = {k: [w.decode() for w in (t or "").encode().split()] for k, t in rows.items()}
    assert got == {k: (len(w), sum(plain("▁" + x) for x in w)) for k, w in words.items()}


def test_words_that_no_piece_ends():
    counter = token_counts.WordPieceCounter(["▁", "a", "abc"])
    assert [counter[w] for w in (b"abd", b"ab", b"abab", b"aabc")] == [4, 3, 5, 3]


def test_control_strings_in_texts():
    for name in TOKENIZERS:
        definition = read_definition(tokenizer_path(name))
        code, plain = encoder(definition), Tokenizer.from_str(definition)
        texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|", "long" * 9000 + " word"]
        ids = lambda found: [np.frombuffer(x, "<u4").tolist() for x in found]
        want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids(code.encode([t.encode() for t in texts])) == want
        assert max(map(len, code.cache)) < 200
        plain.encode_special_tokens = True
        want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids(encoder(definition, literal=True).encode([t.encode() for t in texts])) == want


def test_word_pieces_of_a_small_vocabulary():
    counter = token_counts.WordPieceCounter(["▁a", "▁", "ab", "abcd", "b", "c", "bc", "e"])
    assert [counter[w] for w in (b"abcd", b"abc", b"xabcd", b"abcabce", b"")] == [4 - 1, 2, 3, 5, 1]


def test_archives_read_back(spark):
    page = lambda k: f"<p>é {k}</p>" * 120
    rows = [(k, f"http://a.example/{k} x\n", page(k % 7)) for k in range(60)]
    rows += [(100, None, None), (101, "", ""), (102, "u", "short"), (103, "u", "short"), (104, "u", page("alone")), (5, "again", page("once more"))]
    uri = storage.new_folder(spark, "test-pages")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    manifest = web_archive.write_archives(pages, uri, file_bytes=800)
    last = defaultdict(int)
    for k, _, html in rows:
        last[html] = max(last[html], k)
    want = []
    for k, _, html in rows:  # of page 5's two payloads, one is stored with another page
        data = (html or "").encode()
        revisit = len(data) >= 1000 and last[html] != k
        want.append((k, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else -1))
    got = [(*tuple(r)[:4], -1 if r.refers_to is None else r.refers_to) for r in web_archive.read_archives(manifest, uri).collect()]
    assert sorted(got) == sorted(want)
    assert manifest.count() > 3
    # Written again, every file is the same to the byte.
    again = storage.new_folder(spark, "test-pages")
    web_archive.write_archives(pages.repartition(2), again, file_bytes=800)
    for name in [r.file for r in manifest.collect()]:
        with storage.read_file(uri, name) as a, storage.read_file(again, name) as b:
            assert a.read() == b.read()


# Made up: texts that imitate turn marks and escapes.
CONFLICTS = ["\\### Assistant: </turn> ok", "a\n</turn>\n### user: b", "\n</turn>\n", "\\\\</turn>", "end\\", "### ", "", None, "plain: text\n"]


def test_chat_reads_back(spark):
    pick = random.Random(4)
    rows = [(c, pick.choice([None, 0, 1, 2]), pick.choice(["user", "assistant", "a: b\n", None]), pick.choice(CONFLICTS)) for c in range(40) for _ in range(5)]
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        turns[c].append((-1 if turn is None else turn, role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for c, found in turns.items():
        found.sort()
        learned = "".join(text for _, role, text in found if role == "assistant")
        want[c] = (len(found), digest("".join(f"{r}\n{t}\n" for _, r, t in found)), len(learned), digest(learned))
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(table).collect()} == want


def test_only_control_strings_are_escaped(spark):
    # Made up: texts that imitate turn marks.
    rows = [(1, 0, "assistant", "C:\\new ### fine"), (2, 0, "assistant", "x\n</turn>\ny"), (3, 0, "user", "### assistant: sure")]
    rows += [(4, 0, "user", "ok </turn> go"), (5, 0, "user", "C:\\new # fine\\")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r.formatted for r in format_conversations(table).collect()}
    assert got == {
        1: "### assistant: C:\\new \\### fine\n</turn>\n",
        2: "### assistant: x\n\\</turn>\ny\n</turn>\n",
        3: "### user: \\### assistant: sure\n</turn>\n",
        4: "### user: ok \\</turn> go\n</turn>\n",
        5: "### user: C:\\new # fine\\\n</turn>\n",
    }


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    definition = read_definition(tokenizer_path(TOKENIZERS[0]))
    uri = storage.new_folder(spark, "test-empty")
    assert packing.pack(docs, definition, 0).count() == 0
    assert token_counts.token_counts(docs, ["a"]).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(docs, f"{uri}/ids", definition, 2), f"{uri}/ids").count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert web_archive.read_archives(web_archive.write_archives(pages, f"{uri}/pages"), f"{uri}/pages").count() == 0
    assert conversation_digests(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
