"""Operators that compare documents with each other or place them, against brute force."""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from firmmatch.llm import jaccard_join, line_dedup, packing, sharding, signature_tree, warc


def brute_line_dedup(docs, min_words):
    """Line positions (over non-blank lines) inside later copies of runs with ``min_words`` words."""
    lines = {d: [x.strip() for x in t.split("\n") if x.strip()] for d, t in docs}
    seen, gone = {}, defaultdict(set)
    for d in sorted(lines):
        for a in range(len(lines[d])):
            for b in range(a + 1, len(lines[d]) + 1):
                run = tuple(lines[d][a:b])
                if sum(len(x.split()) for x in run) >= min_words and seen.setdefault(run, (d, a)) != (d, a):
                    gone[d].update(range(a, b))
    return {d: "\n".join(x for i, x in enumerate(lines[d]) if i not in gone[d]) for d in lines}


@pytest.mark.parametrize("seed, common", [(1, 1000), (2, 1000), (1, 3), (2, 1)])
def test_line_dedup(make_docs, monkeypatch, seed, common):
    monkeypatch.setattr(line_dedup, "COMMON_COPIES", common)
    random.seed(seed)
    pool = ["a b c", "d", "e f", "g h i j", "k l", "m n o p q r"]
    docs = [(i, "\n".join(random.choice(pool) for _ in range(random.randint(0, 9)))) for i in range(12)]
    got = line_dedup.remove_repeated_lines(make_docs(docs), min_words=6).collect()
    assert {r.doc_id: r.text for r in got} == brute_line_dedup(docs, 6)
    assert got[0].row == "r" and got[0].id == 7


def test_line_dedup_odd_rows(make_docs):
    run = "one two three\n\n  four five six  "
    docs = [(1, run), (2, "x\n" + run.strip() + "\ny"), (None, run), (1, run), (3, None), (4, ""), (5, "\n\n")]
    got = [(r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(make_docs(docs), min_words=6).collect()]
    assert sorted(got, key=repr) == sorted([(1, run), (2, "x\ny"), (None, ""), (1, run), (3, None), (4, ""), (5, "\n\n")], key=repr)
    assert line_dedup.remove_repeated_lines(make_docs([])).count() == 0
    once = line_dedup.remove_repeated_lines(make_docs(docs), min_words=6)
    again = line_dedup.remove_repeated_lines(once, min_words=6)
    assert again.columns == once.columns and sorted(map(str, again.where("doc_id > 1").select("doc_id", "text").collect())) == sorted(map(str, once.where("doc_id > 1").select("doc_id", "text").collect()))


def test_warc_round_trip(spark, tmp_path):
    html = ["<p>one</p>", "<p>one</p>", "", None, "é\r\n\r\nWARC/1.1\r\n" * 50, "z" * 100_000]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} a", h, "k") for i, h in enumerate(html)] + [(1, None, html[0], "k")], "page_id long, url string, html string, digest string")
    warc.write_archives(pages.repartition(2), str(tmp_path / "a"))
    for file in (tmp_path / "a").glob("part-*"):
        assert gzip.decompress(file.read_bytes()).count(b"\r\n\r\n") > 0
    rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    payloads = [(h or "").encode() for h in html]
    want = []
    for i, p in [*enumerate(payloads), (1, payloads[0])]:
        last = max(j for j, q in enumerate(payloads) if p == q)
        refers = None if last == i else f"urn:page:{last}"
        want.append((f"urn:page:{i}", "revisit" if refers else "response", refers, base64.b32encode(hashlib.sha1(p).digest()).decode(), len(p), None if refers else p))
    got = [(r.record_id, r.record_type, r.refers_to_id, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_warc_byte_ranges_and_chance_magic(spark, tmp_path):
    """Stored (uncompressed) members that contain the gzip magic, read in tiny ranges."""
    payloads = [bytes([i]) * 40 + warc.MAGIC * (i % 3) + b"tail" * i for i in range(40)]
    data = b""
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:t:{i}>\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        pack = zlib.compressobj(0, wbits=31)
        data += pack.compress(head + block + b"\r\n\r\n") + pack.flush()
    (tmp_path / "x.warc").write_bytes(data)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "197")
        rows = warc.read_archives(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {r.record_id: bytes(r.payload) for r in rows} == {f"urn:t:{i}": p for i, p in enumerate(payloads)}
    assert len(rows) == len(payloads)


def test_sharding(make_docs):
    docs = [(i, "é" * (i % 50)) for i in range(4000)] + [(5, None), (None, "x"), (5, "é" * 5)]
    tree = sharding.ShardTree.regular(5, 2, 4)
    rows = sharding.shard_documents(make_docs(docs), tree).collect()
    assert len(rows) == len(docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 2 * min(map(len, slots.values()))
    assert 50 < sum(r.grown_shard == 40 for r in rows) < 150
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 5} == {(16, 0), (26, zlib.crc32("éé".encode() * 2 + "é".encode()))}
    assert sharding.shard_documents(make_docs([]), tree).count() == 0


def test_heavier_subtree_only_gains(spark):
    keys = spark.range(5000)
    before, after = sharding.ShardTree((((1, 1), (1,)), ((2,),))), sharding.ShardTree((((1, 1), (1,)), ((4,),)))
    key = keys.id.cast("string")
    moved = keys.select(before.shard_of(key).alias("a"), after.shard_of(key).alias("b")).where("a != b")
    assert {r.b for r in moved.collect()} == {3}


def test_packing(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    random.seed(3)
    texts = [" ".join(random.choice(["one", "été", "12", "<|endoftext|>", "x\n\n"]) for _ in range(random.randint(0, 90))) for _ in range(60)]
    docs = [*enumerate(texts), (90, None), (91, "")]
    rows = packing.pack_documents(make_docs(docs + [(91, "")]), path, room=32).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 91:
            pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc_id, text in docs[:-1]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start, crc) == (k, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 32 or k == 0
            at += length
        assert at == len(ids)
    for spans in sequences.values():
        ends = [0] + [a + n for a, n in sorted(spans)]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 32
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.1 * total / 32 + 1
    assert packing.pack_documents(make_docs([]), path).count() == 0


def test_ids_of_special_tokens_and_very_long_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = packing.Encoder(path), Tokenizer.from_file(path)
    assert encoder.ids("a<|endoftext|> b") == [64, 50256, 275]
    for text in ["a <|endoftext|>\n<|endof|>", "\x00\x7f\xa0\xad é 漢 🙂", " " * 2_000_000 + "x", "a\n" + "\n" * 150_000, "ab" * 100_000]:
        assert encoder.ids(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_archives_by_their_usual_name_and_with_damage(spark, tmp_path):
    random.seed(6)
    payloads = [random.randbytes(random.randint(10, 9000)) for _ in range(40)]
    members = [gzip.compress(
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:t:%d>\r\nContent-Length: %d\r\n\r\nHTTP/1.1 200 OK\r\n\r\n%s\r\n\r\n" % (i, len(p) + 19, p)
    ) for i, p in enumerate(payloads)]
    for i in (7, 8, 20):  # spoilt in the middle
        half = len(members[i]) // 2
        members[i] = members[i][:half] + bytes(b ^ 255 for b in members[i][half : half + 40]) + members[i][half + 40 :]
    members[-1] = members[-1][:-30]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for part in ("7000", "100000000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", part)
            rows = warc.read_archives(spark, str(tmp_path / "crawl.warc.gz"), with_unreadable=True).collect()
            whole = {f"urn:t:{i}": p for i, p in enumerate(payloads) if i not in (7, 8, 20, 39)}
            assert {r.record_id: bytes(r.payload) for r in rows if r.record_type == "response"} == whole
            assert sum(r.record_type == "unreadable" for r in rows) == 4 and len(rows) == 40
        assert warc.read_archives(spark, str(tmp_path / "crawl.warc.gz")).count() == 36
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_open_sequences_finds_the_tightest_fit():
    random.seed(0)
    tree, rooms = packing.OpenSequences(50), Counter()
    for i in range(3000):
        if random.random() < 0.5:
            room = random.randint(1, 50)
            tree.push(room, i)
            rooms[room] += 1
        else:
            least = random.randint(1, 50)
            want = min((r for r, n in rooms.items() if n and r >= least), default=None)
            got = tree.pop_tightest(least)
            assert (got and got[0]) == want
            if want:
                rooms[want] -= 1


def brute_components(docs, size, num, den):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {d: shingles(t) for d, t in docs}
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {d: (len(sets[d]), component[d]) for d in sets}


def varied_copies(seed, count):
    random.seed(seed)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(4))
    docs = []
    for i in range(count):
        words = random.choice(docs)[1].split() if docs and random.random() < 0.7 else [word() for _ in range(random.randint(1, 80))]
        for _ in range(random.randint(0, 2)):
            words[random.randrange(len(words))] = word()
        docs.append((i, " ".join(words)))
    return docs


def test_jaccard_join(make_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    docs = varied_copies(4, 150) + [(200, None), (201, ""), (202, " "), (203, "Solo"), (204, "solo")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(make_docs(docs), 4, (85, 100)).collect()}
    assert got == brute_components(docs, 4, 85, 100)
    want = {c for _, c in brute_components(docs, 5, 80, 100).values()}
    kept = jaccard_join.keep_one_of_similar(make_docs(docs + [docs[0]]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want) and kept.columns == make_docs([]).columns
    assert jaccard_join.similar_groups(make_docs([])).count() == 0


def test_signature_tree_misses_no_pair():
    random.seed(9)
    sets = [np.unique(np.array([random.getrandbits(63) for _ in range(random.randint(1, 60))], np.uint64)) for _ in range(60)]
    sets += [np.unique(np.concatenate([s[2:], s[:1]])) for s in sets if len(s) > 3]
    sets.sort(key=len)
    x, y, _ = signature_tree.candidate_pairs(sets, 85, 100)
    found = set(zip(x.tolist(), y.tolist()))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 85 * (len(a) + len(b) - common):
                assert (j, i) in found
