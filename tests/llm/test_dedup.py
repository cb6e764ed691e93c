import hashlib
import random
import uuid
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from recordflow.llm import exact, lines, sentences, simhash
from recordflow.operators.components import connected_components


def index(spark):
    return exact.DigestIndex(spark, f"digests_{uuid.uuid4().hex[:8]}", buckets=4)


def ascii_fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups_match_plain_python(spark, docs):
    groups = defaultdict(list)
    rows = docs.collect()
    for r in rows:
        groups[ascii_fold(r.text)].append(r.doc_id)
    got = {r.doc_id: r for r in exact.duplicate_report(docs, index(spark)).collect()}
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert bytes(r.digest) == hashlib.sha256(text.encode()).digest()


def test_index_keeps_earlier_batches(spark):
    seen = index(spark)
    first = spark.createDataFrame([(5, "Ab"), (9, "É")], "doc_id bigint, text string")
    later = spark.createDataFrame([(7, "aB"), (8, "new"), (3, "NEW"), (1, "é")], "doc_id bigint, text string")
    assert {r.doc_id for r in exact.deduplicate(first, seen).collect()} == {5, 9}
    for _ in range(2):  # running a batch again changes nothing
        assert {r.doc_id for r in exact.deduplicate(later, seen).collect()} == {8, 1}
    assert spark.table(seen.table).count() == 4


def test_exact_odd_rows(spark, odd_docs, no_docs):
    kept = exact.deduplicate(odd_docs, index(spark)).collect()
    assert sorted((r.doc_id, r.id) for r in kept) == [(2, 2), (3, 3), (5, 5), (6, 6), (7, 8)]
    assert exact.deduplicate(no_docs, index(spark)).count() == 0


def plain_fingerprint(text):
    words = ascii_fold(text).replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_simhash_groups_match_all_pairs(spark, docs):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    ids = sorted(prints)
    close = [(a, b) for a in ids for b in ids if a < b and bin(prints[a] ^ prints[b]).count("1") <= 4]
    expected = roots(ids, close)
    got = {r.id: (r.fp & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], expected[i]) for i in ids}


def test_links_connect_close_fingerprints_crowded_or_not(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for c in centres for _ in range(40)}
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(50)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    close = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 4]
    expected = {n: r for n, r in roots(signed, close).items() if any(n in pair for pair in close)}
    df = spark.createDataFrame([(s,) for s in signed], "fp bigint")
    for crowd in (4096, 3):
        links = simhash.fingerprint_links(df, 4, crowd=crowd)
        assert all(bin((r.a ^ r.b) & (1 << 64) - 1).count("1") <= 4 for r in links.collect())
        assert {r.node: r.component for r in connected_components(links, "a", "b").collect()} == expected


def test_simhash_odd_rows(odd_docs, no_docs):
    got = [(r.id, r.fp == 0, r.component_id) for r in simhash.near_duplicate_groups(odd_docs).collect()]
    assert len(got) == odd_docs.count()
    assert {(1, True, 1), (2, True, 1), (None, True, 1), (4, False, 4), (5, False, 4), (None, False, 6)} <= set(got)
    assert simhash.near_duplicate_groups(no_docs).count() == simhash.keep_one_per_group(no_docs).count() == 0
    assert simhash.keep_one_per_group(odd_docs).columns == odd_docs.columns


def made_up_sentences(rng, n):
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(3, 14))) + "." for _ in range(n))


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(3)
    passage = made_up_sentences(rng, 8)
    own = {i: (made_up_sentences(rng, 5), made_up_sentences(rng, 4)) for i in range(30)}
    rows = [(i, f"{a} {passage} {b}" if i % 3 else f"{a} {b}") for i, (a, b) in own.items()]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in sentences.remove_repeated_passages(df).collect()}
    for i, text in rows:
        assert got[i] == ("{} {}".format(*own[i]) if i % 3 and i > 1 else text)


def test_passages_repeated_within_one_document():
    text = made_up_sentences(random.Random(4), 6) + "\n"
    assert sentences.without_spans([text + text, None, text], [None] * 3, 15) == [text, None, text]
    assert sentences.without_spans(["la " * 100], [None], 15) == ["la " * 15]


def test_passages_within_sentences_go(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    stopped = lambda ws, every: [w + "." * (i % every == every - 1) for i, w in enumerate(ws)]
    rows, own = [], {}
    for n, every in ((22, 1000), (50, 1000), (50, 30), (50, 9), (400, 1000)):
        for _ in range(40):
            passage = stopped(words(n), every)
            for first in (True, False):
                before, after = words(rng.randint(1, 30)), words(rng.randint(1, 30))
                own[len(rows)] = (before, passage, after, first)
                rows.append((len(rows), " ".join(before + passage + after)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in sentences.remove_repeated_passages(df).collect()}
    for i, text in rows:
        before, passage, after, first = own[i]
        if first:
            assert got[i] == text
        else:
            rest = got[i].split()
            assert rest[:len(before)] == before and rest[-len(after):] == after
            assert len(rest) - len(before) - len(after) <= 14


def test_sentences_join_to_the_text(docs, odd_docs):
    for r in docs.union(docs).collect() + odd_docs.collect():
        assert "".join(sentences.sentences(r.text or "")) == (r.text or "")


def plain_without_passages(rows, least_words):
    """Remove every run of sentences that stands in an earlier row; sentences are short, and rows do not repeat themselves."""
    seen, rest = {}, {}
    parts = {i: sentences.sentences(text) for i, text in rows}
    runs = {}
    for i, own in parts.items():
        sizes = [len(s.split()) for s in own]
        runs[i] = {(a, b) for a in range(len(own)) for b in range(a + 1, len(own) + 1) if sum(sizes[a:b]) >= least_words and (
            sum(sizes[a: b - 1]) < least_words or sum(sizes[a + 1: b]) < least_words)}
        for a, b in runs[i]:
            seen.setdefault("".join(own[a:b]).strip(), i)
    for i, own in parts.items():
        gone = {k for a, b in runs[i] if seen["".join(own[a:b]).strip()] < i for k in range(a, b)}
        rest[i] = "".join(s for k, s in enumerate(own) if k not in gone)
    return rest


def test_repeated_sentences_match_plain_python(spark):
    rng = random.Random(12)
    stock = [made_up_sentences(rng, 1) for _ in range(300)]
    rows = []
    for i in range(60):
        at = rng.randrange(280)
        rows.append((i, " ".join([made_up_sentences(rng, rng.randint(1, 4)), *stock[at: at + rng.randint(1, 12)], made_up_sentences(rng, 2)])))
    got = {r.doc_id: r.text for r in sentences.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    expected = plain_without_passages(rows, 15)
    assert got == expected and sum(expected[i] != text for i, text in rows) > 20


def test_passages_odd_rows(odd_docs, no_docs):
    got = sentences.remove_repeated_passages(odd_docs)
    assert got.columns == odd_docs.columns and got.count() == odd_docs.count()
    assert sentences.remove_repeated_passages(no_docs).count() == 0
    short = lambda rows: sorted(map(repr, [r for r in rows if len(r.text or "") < 100]))
    assert short(got.collect()) == short(odd_docs.collect())


def test_repeated_line_runs_match_plain_python(spark):
    rng = random.Random(6)
    line = lambda: f"line {rng.randrange(10**9)}"
    shared = [line() for _ in range(40)]
    rows = []
    for i in range(20):
        cut = rng.randrange(3)
        rows.append((i, "\n".join([line() for _ in range(rng.randint(0, 6))] + shared[cut:] + [line(), "", line()])))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(df).collect()}
    assert got == without_repeated_lines(rows)
    for i, text in rows:
        assert i == 0 or len(got[i].split("\n")) < 25


def without_repeated_lines(rows):
    seen, rest = set(), {}
    for i, text in sorted(rows):
        parts, first, gone = text.split("\n"), {}, set()
        for at, pair in enumerate(zip(parts, parts[1:])):
            if "".join(pair).strip() and (pair in seen or at > first.setdefault(pair, at) + 1):
                gone |= {at, at + 1}
        seen |= set(first)
        rest[i] = "\n".join(p for at, p in enumerate(parts) if at not in gone)
    return rest


def test_short_repeated_line_runs_go_whole(spark):
    rng = random.Random(8)
    line = lambda: f"line {rng.randrange(10**9)}"
    rows, expected = [], {}
    for n in range(2, 11):
        for _ in range(20):
            run = [line() for _ in range(n)]
            for first in (True, False):
                before, after = ([line() for _ in range(rng.randint(1, 4))] for _ in range(2))
                expected[len(rows)] = "\n".join(before + run * first + after)
                rows.append((len(rows), "\n".join(before + run + after)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in lines.remove_repeated_lines(df).collect()} == expected


def test_lines_repeated_within_one_document(spark):
    texts = ["a\nb\nc\na\nb", "a\na\na", "a\na\na\na\na", "\n\n\n\n\n", "x\n\ny\nx\n\nz", "a\nb\na"]
    rest = ["a\nb\nc", "a\na\na", "a\na", "\n\n\n\n\n", "x\n\ny\nz", "a\nb\na"]
    df = spark.createDataFrame([(None, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    assert [r.text for r in lines.remove_repeated_lines(df).orderBy("n").collect()] == rest


def test_lines_odd_rows(odd_docs, no_docs):
    got = lines.remove_repeated_lines(odd_docs)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, odd_docs.collect()))
    assert lines.remove_repeated_lines(no_docs).count() == 0


def test_chunks_of_a_copied_run_do_not_depend_on_what_surrounds_it(spark):
    rng = random.Random(10)
    line = lambda: f"line {rng.randrange(10**9)}"
    run = [line() for _ in range(60)]
    rows = [(i, "\n".join([line() for _ in range(i)] + run[i:] + [line()])) for i in range(9)]
    df = spark.createDataFrame(rows, "id bigint, text string")
    chunks = df.select("id", F.inline(lines._let(lines._lines(df.text), lines.line_chunks))).where("chunk is not null").collect()
    of = [{r.chunk for r in chunks if r.id == i} for i in range(9)]
    assert all(len(found & of[0]) >= 4 for found in of)


def test_chunks_change_no_result(spark, docs, monkeypatch):
    texts = docs.where("text like '%\n%'").select("doc_id", "text")
    expected = without_repeated_lines([tuple(r) for r in texts.collect()])
    for every in (1, 4, 10**9):  # only pairs, the usual chunks, whole texts as chunks
        monkeypatch.setattr(lines, "CUT_EVERY", every)
        assert {r.doc_id: r.text for r in lines.remove_repeated_lines(texts).collect()} == expected
