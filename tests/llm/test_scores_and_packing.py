"""Pseudonyms, packing, licence notices, quality rules and classifiers."""

import os
import random
import re
import zlib
from collections import Counter
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import fertility, licenses, packing, pseudonyms, site_quality, toxicity
from barlake.llm.learning import by_hash, fold
from tests.llm.test_links_and_text import prose

KEY = b"made up for this test"
# Invented personal data, in valid formats.
PERSONAL = ("Write to ann.b7@mail.example.org or call +1 (743) 555-3824, card 4785 3805 9239 1139, host 10.20.30.40, "
            "born 1987-03-12, SSN 123-45-6789, account DE89 3704 0044 0532 0130 00, token = \"2321bac4d15ec8f90433955bf9d3cf6\".")


def test_permutation_is_one_to_one_and_reversible():
    for size in (1, 2, 10, 257, 1000):
        moved = [pseudonyms.Permutation(KEY).move(v, size, "t") for v in range(size)]
        assert sorted(moved) == list(range(size))
        assert [pseudonyms.Permutation(KEY, True).move(v, size, "t") for v in moved] == list(range(size))


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    new, kinds = pseudonyms.pseudonymize(PERSONAL, KEY)
    assert kinds == ["email", "phone", "card", "ip", "date", "ssn", "iban", "secret"]
    assert re.sub(r"[0-9a-z]", "x", re.sub(r"\d+\.\d+\.\d+\.\d+", "", new)) == re.sub(r"[0-9a-z]", "x", PERSONAL.replace("10.20.30.40", ""))
    assert pseudonyms.pseudonymize(new, KEY, reverse=True)[0] == PERSONAL
    card = re.search(r"card ([\d ]+)", new).group(1).replace(" ", "")
    assert card != "4785380592391139" and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert card in pseudonyms.pseudonymize("paid by 4785380592391139", KEY)[0]
    for clean in ["card 4785380592391138", "on 1987-02-30", "version 1.2.3", "999.1.1.1", "1234567", "", "no data"]:
        assert pseudonyms.pseudonymize(clean, KEY) == (clean, [])
    df = spark.createDataFrame([(1, PERSONAL, "a"), (None, None, "b"), (2, "", None)], "doc_id long, text string, kinds string")
    out = pseudonyms.pseudonymize_text(df, KEY)
    assert out.columns == df.columns and {r.text for r in out.collect()} == {new, None, ""}


def test_values_are_found_beside_other_characters_and_without_zeros():
    # Invented dates, and well-known sample card and account numbers.
    for text, value, kind in [
            ("4111 1111 1111 1111 123", "4111 1111 1111 1111", "card"), ("no 12 4111 1111 1111 1111", "4111 1111 1111 1111", "card"),
            ("4111 1111 1111 1111 03.04.2021", "4111 1111 1111 1111", "card"),
            ("DE89370400440532013000 BIC COBADEFFXXX", "DE89370400440532013000", "iban"),
            ("KONTO AB12 DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 00", "iban"),
            ("on 3/14/2021", "3/14/2021", "date"), ("on 2021-3-4.", "2021-3-4", "date")]:
        new, kinds = pseudonyms.pseudonymize(text, KEY)
        assert kind in kinds and value not in new, text
    for text in ["on 3/14/2021", "2021-3-4"]:
        assert pseudonyms.pseudonymize(pseudonyms.pseudonymize(text, KEY)[0], KEY, reverse=True)[0] == text


def test_phone_numbers_may_be_outside_the_assigned_ranges():
    # Invented numbers.
    for text in ["+1 (017) 555-7713", "(743) 155-7713", "017-555-7713"]:
        new, kinds = pseudonyms.pseudonymize(text, KEY)
        assert kinds == ["phone"] and new[-8:] != text[-8:] and pseudonyms.pseudonymize(new, KEY, reverse=True)[0] == text


def test_national_phone_numbers_are_replaced():
    # Invented numbers in the notations of several countries.
    for text in ["1-800-555-1234", "(020) 7946 0958", "030/1234567", "01 23 45 67 89"]:
        new, kinds = pseudonyms.pseudonymize(text, KEY)
        assert kinds == ["phone"] and new[-5:] != text[-5:], text
        assert pseudonyms.pseudonymize(new, KEY, reverse=True)[0] == text
    for clean in ["0.1 23 45", "01 23 45 67", "1/1234567", "020 30 40 50"]:
        assert pseudonyms.pseudonymize(clean, KEY) == (clean, [])


def test_no_letter_of_a_name_stays():
    # Invented addresses.
    for text in ["m\u00fcller@example.org", "john.o'neil@example.org", "\u00d8ystein+x@example.org", "'anna@example.org'"]:
        new, kinds = pseudonyms.pseudonymize(text, KEY)
        assert kinds == ["email"] and new.endswith(text[text.index("@"):])
        assert sum(a == b for a, b in zip(new, text.partition("@")[0]) if a.isalpha()) <= 1
        assert pseudonyms.pseudonymize(new, KEY, reverse=True)[0] == text


def test_every_date_has_a_pseudonym_of_its_own():
    days = [date(1980, 1, 1) + timedelta(n) for n in range(0, 365 * 45)]
    linked = {}
    for form in ("{0.day:02d}/{0.month:02d}/{0.year}", "{0.month:02d}/{0.day:02d}/{0.year}", "{0.day:02d}.{0.month:02d}.{0.year}",
                 "{0.year}-{0.month}-{0.day}"):
        texts = {form.format(d): d for d in days if not (form.startswith("{0.day:02d}/") and d.day <= 12)}
        moved = {t: pseudonyms.pseudonymize(t, KEY)[0] for t in texts}
        assert len(set(moved.values())) == len(texts)
        assert all(pseudonyms.pseudonymize(new, KEY, reverse=True)[0] == t for t, new in moved.items())
        for text, new in moved.items():
            numbers = sorted(map(int, re.findall(r"\d+", new)))
            assert linked.setdefault(texts[text], numbers) == numbers


def test_pseudonyms_of_odd_tables(spark):
    df = spark.createDataFrame([(1, PERSONAL, "a"), (1, PERSONAL, "a"), (2, "x" * 300_000 + " 1987-03-12", "b")],
                               "doc_id long, text string, Replaced string")
    out = pseudonyms.pseudonymize_text(df, KEY, kinds="replaced")
    assert out.columns == ["doc_id", "text", "replaced"] and out.where("false").count() == 0
    rows = out.collect()
    assert rows[0] == rows[1] and rows[2].replaced == ["date"]


def test_packing_places_every_token_once(spark):
    rng = random.Random(4)
    rows = [(i, prose(i, rng.choice([3, 40, 40, 300, 700]))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "It's ÉCOLE, dogs' (x)! a<|endoftext|>B <|ENDOFTEXT|> 12ab naïve… 中文 ΑΣ"), (1, rows[1][1])]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    expected = Counter()
    for doc_id, text in rows:
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at:at + 2048], "<u4")
            expected[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    room = []
    for length in sorted((r.length for r in packed), reverse=True):  # first fit, longest first
        fits = next((i for i, free in enumerate(room) if free >= length), None)
        if fits is None:
            room.append(2048 - length)
        else:
            room[fits] -= length
    assert len(sequences) <= len(room)


def test_plans_use_the_whole_histogram():
    rng = np.random.default_rng(5)
    for size in (0, 1, 30, 5000):
        histogram = np.bincount(rng.integers(1, 65, size), minlength=65)
        used = Counter()
        for lengths, count in packing.plan_sequences(histogram, 64):
            assert sum(lengths) <= 64 and count > 0
            used.update({length: count * n for length, n in Counter(lengths).items()})
        assert all(used[length] == n for length, n in enumerate(histogram))


def test_license_phrases_match_a_word_scan(spark):
    texts = ["MIT\n * License mit license; Apache-License", "permit license, mit licenses", None, "", "GNU General  Public License v3",
             "émit license", "mit license " * 3000, "Released under the MIT License. All rights reserved."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for phrase, label in licenses.PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert rows[4].labels == "gpl,gpl-3.0" and rows[7].labels == "mit,proprietary" and rows[3].score == 0


def test_inner_detections_are_dropped(spark):
    df = spark.createDataFrame([(1, "the GNU Lesser General Public License version 2.1 applies")], "doc_id long, text string")
    found = {d.label for d in licenses.scan_licenses(df, phrases=()).first().detections}
    assert "gpl" not in found and "lgpl-2.1" in found


def test_every_notice_of_a_long_file_is_returned(spark):
    notice = "Part: released under the MIT License.\n"
    df = spark.createDataFrame([(1, notice * 450), (2, "no notice")], "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    assert [(d.label, d.start) for d in rows[1].detections] == [("mit", 6 + i * len(notice)) for i in range(450)]
    assert rows[1].labels == "mit" and rows[2].detections == []


def test_notices_may_be_indented_or_boxed(spark):
    gap = "\n *" + " " * 40
    texts = {"apache-2.0": "Apache License\n" + " " * 27 + "Version 2.0, January 2004",
             "gpl-3.0": "GNU GENERAL PUBLIC LICENSE\n" + " " * 23 + "Version 3, 29 June 2007",
             "mit": gap.join("Permission is hereby granted, free of charge, to any person obtaining a copy".split()),
             "bsd-3-clause": gap.join("Neither the name of the author nor the names of its contributors may be used to "
                                      "endorse or promote products without specific prior written permission".split())}
    rows = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert all(r.doc_id in r.labels.split(",") for r in rows), rows


def test_quality_counts_match_brute_force(spark):
    texts = ["a b c a b c", "x\nx\n \n \nx y", "# $5 <b>", None, "", "é é é é", prose(1, 60), "one two " * 40, "\n".join([prose(2, 9)] * 3)]
    rows = fertility.judge_texts(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_encoded_data_is_outside_the_bands(spark):
    rng = random.Random(2)
    encoded = " ".join("".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=60)) for _ in range(80))
    plain = "The river was high after the rain and people walked along its banks to look at the water. "
    sentences = " ".join(plain.replace("river", w) for w in ["lake", "sea", "canal", "brook"]) + " " + " ".join(
        "several other things happened during that long summer when nobody expected visitors from distant places".split())
    rows = fertility.judge_texts(spark.createDataFrame([(1, encoded, "en"), (2, sentences, "en")], "doc_id long, text string, lang string"))
    measured = {r.doc_id: r.chars_per_token for r in rows.collect()}
    assert measured[1] < fertility.BANDS["en"].min_chars_per_token < measured[2]


def test_bands_follow_the_corpus(spark):
    # Made-up texts: common words, and the same words with their letters shuffled. One in nine is of a rare language.
    rng = random.Random(6)
    common = ("people water summer river house morning letter garden village school music winter market doctor "
              "question answer picture family country history number machine island captain").split()
    rows = []
    for i in range(440):
        words = rng.choices(common, k=25) + prose(i, 3).split() + rng.sample(common, 24) + rng.choices(common, k=20)
        rows.append((i, " ".join("".join(rng.sample(w, len(w))) if i % 11 == 0 else w for w in words), "de" if i % 9 == 0 else "en"))
    judged = fertility.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("not base_failed").collect()
    shuffled = [r for r in judged if r.doc_id % 11 == 0]
    assert {r.band for r in shuffled} == {"en", "de"} and sum(r.band == "de" for r in judged) < 50
    assert len(judged) > 400 and min(r.chars_per_token for r in shuffled) > fertility.BANDS["en"].min_chars_per_token
    assert not any(r.kept for r in shuffled) and sum(r.kept for r in judged) > 0.95 * (len(judged) - len(shuffled))


def test_toxicity_learns_from_positives_and_unlabelled_text(spark):
    # Made-up insults stand for toxic words.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 6 == 0
        words = prose(i, 60).split()
        if toxic:
            words[10:10] = rng.choices(["grumblefoot", "snarkbrain", "mudhead"], k=3)
        rows.append((i, " ".join(words)))
        if i // 6 % 2 == 0:
            labels.append((i, int(toxic)))
    documents = spark.createDataFrame(rows + [(9001, None), (9002, "")], "doc_id long, text string")
    model = toxicity.fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.score_toxicity(documents, model).where(fold("doc_id") == 0).where("doc_id < 9000").collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 6 == 0) for r in scored)
    assert right / len(scored) > 0.97
    clean = toxicity.drop_toxic(documents, model)
    assert clean.columns == documents.columns and clean.where("doc_id >= 9000").count() == 2
    empty = toxicity.fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(documents, empty).count() == documents.count()


def test_small_sites_lean_on_the_level_above(spark):
    rows = [("big", "a", 0.9)] * 200 + [("big", "b", 0.2)] * 100 + [("bad", "a", 0.1)] * 200 + [("bad", None, 0.9)] + [(None, "a", 0.5)]
    shares = site_quality.shrink_levels(spark.createDataFrame(rows, "host string, path string, text_score double"), ["host", "path"])
    got = {(r.host, r.path): r.share for r in shares.collect()}
    assert len(got) == 5 and abs(got["big", "a"] - 0.9) < 0.05 and abs(got["big", "b"] - 0.2) < 0.05
    assert 0.1 < got["bad", None] <= 0.9


def test_site_quality_on_held_out_labels(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        text = prose(i, 80) if good else " ".join(f"{w}###" for w in prose(i, 20).upper().split() * 4)
        rows.append((i, text, f"s{rng.randrange(5)}", "en"))
        labels.append((i, int(good)))
    documents = spark.createDataFrame(rows + [(7001, None, None, None)], "doc_id long, text string, source string, lang string")
    judged = site_quality.judge_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int"), ["source", "lang"])
    assert judged.count() == 601
    held = judged.where(F.col("doc_id") < 7000).where(fold("doc_id") == 0).collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in held) / len(held) > 0.97


def test_the_own_score_is_no_evidence_for_the_site(spark):
    scores = {"a": [0.9], "b": [0.2, 0.8, 0.8], "c": [0.1, 0.2, 0.1, 0.3]}
    rows = [(host, score) for host, group in scores.items() for score in group]
    shares = site_quality.shrink_levels(spark.createDataFrame(rows, "host string, text_score double"), ["host"])
    joined = spark.createDataFrame(rows, "host string, text_score double").join(shares, "host").withColumn(
        "others", F.expr(site_quality.OTHERS_SHARE.format(record="record")))
    everyone = [score for _, score in rows]
    for r in joined.collect():
        above = (sum(everyone) - r.text_score) / (len(everyone) - 1)
        group, weight = scores[r.host], r.record[1].weight
        assert abs(r.others - (sum(group) - r.text_score + weight * above) / (len(group) - 1 + weight)) < 1e-9


def test_a_sample_by_hash_is_the_least_of_all_hashes(spark):
    ids = spark.range(50_000).withColumnRenamed("id", "doc_id")
    want = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id")).limit(500).collect()]
    assert [r.doc_id for r in by_hash(ids, 500).collect()] == want
    assert by_hash(ids, 60_000).count() == 50_000


def test_places_of_notices_after_letters_that_grow_in_lower_case(spark):
    text = "İİİ under the MIT License"
    rows = spark.createDataFrame([(1, text), (2, text.replace("İ", "x"))], "doc_id long, text string")
    one, other = licenses.scan_licenses(rows).orderBy("doc_id").collect()
    assert one.detections == other.detections != []
