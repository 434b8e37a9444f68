"""URL rules, SimHash groups, benchmark items and shared passages against brute force."""

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from barlake.llm import decontaminate, repeated_passages, simhash_dedup, url_filter
from barlake.llm.components import connected_components

WORDS = [f"w{i}" for i in range(5000)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_url_rules_match_a_scan_over_all_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "", "block"), ("org", "/f", "allow"),
             ("org", "/fr/x", "block"), ("", "/ads/", "block")]
    hosts = ["net", "x.net", "example.net", "b.example.net", "a.example.net", "notexample.net", "ORG", "q.org", ""]
    paths = ["", "/", "/en/", "/en", "/en/1", "/fr/x/y", "/foo", "/ads/", "/fr?x=/ads/", "?q", "#/ads/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/ads/"]
    df = spark.createDataFrame([(u, "kept?") for u in urls], "url string, verdict string")
    rows = url_filter.judge_urls(df, rules).collect()
    assert len(rows) == len(urls) and df.columns[0] in rows[0].asDict()
    for r in rows:
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
                if (not h or r.host == h or r.host.endswith("." + h)) and r.path.startswith(p) and (r.path or r.host)]
        assert (r.rule, r.verdict) == (max(fits)[3:] if fits else (None, "allow")), r


def test_fingerprint_follows_its_definition():
    for text in ["One two  THREE\tfour É", "a b", "a", "", None, prose(1, 400) + " " + prose(1, 400)]:
        words = [w for w in (text or "").encode().lower().split()]
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.fingerprint(text) % (1 << 64) == expected


def test_links_join_all_fingerprints_within_the_distance(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(4):  # chains of small changes around the random values
        values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in rng.sample(sorted(values), 20)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for distance in (0, 1, 2):
        links = simhash_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
        got = {r.node: r.component for r in connected_components(links).collect()}
        group = {v: {v} for v in signed}
        for (a, x), (b, y) in combinations(zip(signed, values), 2):
            if (x ^ y).bit_count() <= distance and group[a] is not group[b]:
                merged = group[a] | group[b]
                group.update(dict.fromkeys(merged, merged))
        assert {v: got.get(v, v) for v in signed} == {v: min(g) for v, g in group.items()}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "p long, q long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    text = prose(5, 3000)
    rows = [(3, text, 1), (2, text, 1), (2, text, 1), (9, text + " x", 1), (4, None, 1), (5, "", 1), (6, prose(6, 50), 1), (None, text, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    groups = simhash_dedup.near_duplicate_groups(df)
    assert groups.count() == len(rows)
    assert {r.component_id for r in groups.where("doc_id in (4, 5)").collect()} == {4}
    kept = simhash_dedup.drop_near_duplicates(df)
    assert sorted(kept.columns) == sorted(df.columns)
    assert sorted((r.doc_id or 0) for r in kept.collect()) in ([0, 2, 4, 6], [0, 2, 4, 6, 9])
    assert simhash_dedup.drop_near_duplicates(df.limit(0)).count() == 0


def test_a_text_is_kept_though_its_id_is_used_twice(spark):
    copied, unique, other = (prose(i, 300) for i in (31, 32, 33))
    rows = [(1, copied), (5, copied), (5, unique), (5, unique), (7, other), (8, other)]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(1, copied), (5, unique), (7, other)])


def test_benchmark_items_are_found_also_with_small_changes(spark):
    items = [(i, prose(100 + i, 12 + 3 * i)) for i in range(12)] + [(90, None), (91, "too short"), (92, "")]
    docs = []
    for i, item in items[:12]:
        changed = item.upper().split()
        if i >= 9:
            changed[0] = "other"  # one word at the edge leaves over 0.8 of the shingles
        docs.append((i, f"{prose(200 + i, 70)} {', '.join(changed)}. {prose(300 + i, 40)}", "x"))
    docs += [(50, prose(7, 500), "x"), (51, None, "x"), (52, "", "x"), (53, items[3][1], "x"), (0, docs[0][1], "x")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_benchmark_items(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted([(i, i) for i in range(12)] + [(53, 3), (0, 0)])
    exact = next(r for r in found if r.doc_id == 5)
    assert (exact.first_word, exact.end_word, exact.similarity) == (70, 70 + 27, 1.0)
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {50, 51, 52}
    assert decontaminate.find_benchmark_items(documents, benchmark.limit(0)).count() == 0


def test_hamming_blocks_miss_no_fingerprint(spark):
    index = decontaminate.BenchmarkIndex([prose(i, 30) for i in range(200)])
    rng = random.Random(1)
    for value in index.fingerprints[:40].tolist():
        near = value
        for bit in rng.sample(range(64), rng.randrange(20)):
            near ^= 1 << bit
        expected = {(i, (near ^ v).bit_count()) for i, v in enumerate(index.fingerprints.tolist())
                    if (near ^ v).bit_count() <= decontaminate.MAX_DISTANCE}
        assert set(index.near(np.uint64(near))) == expected


def test_shared_passages_survive_shifts(spark):
    passages = [prose(400 + i, 55) for i in range(30)]
    rows = [(2 * i + side, f"{prose(500 + 2 * i + side, 30 + side * 7)} {p} {prose(600 + 2 * i + side, 90)}")
            for i, p in enumerate(passages) for side in (0, 1)]
    rows += [(900, prose(9, 400)), (901, None), (902, ""), (903, "x " * 9 + passages[0][:60])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(df)
    assert {r.doc_id for r in found.collect()} == set(range(60))
    texts = dict(rows)
    for r in found.collect():
        assert texts[r.doc_id].encode()[r.start:r.end].decode() in f" {passages[r.doc_id // 2]} " and r.first_doc_id == r.doc_id // 2 * 2
    assert repeated_passages.repeated_passages(df.where(F.lit(False))).count() == 0


def test_adjoining_passages_keep_a_holder_each(spark):
    passage, own = prose(700, 80), prose(701, 300)
    texts = {2: f"{prose(702, 90)} {passage} {prose(703, 90)}", 3: f"{own} {passage}", 5: f"{own} {passage}"}
    left = {i: bytearray(t.encode()) for i, t in texts.items()}
    for r in repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        if r.first_doc_id != r.doc_id:
            left[r.doc_id][r.start:r.end] = b"\0" * (r.end - r.start)
    assert left[2].decode() == texts[2] and left[3].decode().startswith(own) and not left[5].strip(b"\0")
    assert left[3].count(0) > len(passage) // 2


def test_chunks_cover_the_text_without_gaps(spark):
    text = prose(12, 900) + " " + "é" * 50
    chunks = repeated_passages.document_chunks(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    rows = sorted(chunks.collect(), key=lambda r: r.chunk)
    assert [r.start for r in rows] == [0] + [r.end for r in rows[:-1]] and rows[-1].end == len(text.encode())
    assert sum(r.words for r in rows) == len(text.split())


def test_links_of_a_hot_hub_and_of_a_chain(spark):
    hub = [(7, n) for n in range(100, 4100)]
    chain = [(n, n + 1) for n in range(5000, 5040)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(hub + chain, "p long, q long")).collect()))
    assert got == {n: 7 for n in [7, *range(100, 4100)]} | {n: 5000 for n in range(5000, 5041)}
