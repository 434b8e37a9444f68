"""Finds licence notices in texts with native column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.license_rules import Rule, parse_rules
from barlake.sources.tables import read_table

WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
BLOCK = 200
CONFIDENCE = {3: 0.95, 2: 0.8, 1: 0.5}


def count_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and all non-ASCII characters."""
    # Each match takes one word with everything around it and leaves one character.
    left = F.regexp_replace(F.concat(text, F.lit(" ")), f"[^{WORD}]*+[{WORD}]++[^{WORD}]++", "x")
    return F.when(text.rlike(f"[{WORD}]"), F.length(left)).otherwise(0).cast("long")


def _phrase(phrase: str) -> str:
    first, *rest = phrase.split()
    following = "".join(f"[^{WORD}]+{word}" for word in rest)
    return f"(?i)(?<![{WORD}]){first}(?={following}(?![{WORD}]))"


def _rule_table(rules: list[Rule]) -> Column:
    return F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in rule._asdict().items()]) for rule in rules])


SPAN = "struct<start:int,back:int,low:int,place:int,label:string>"

#: Detections of every rule whose literal the text holds. The lengths of the matches and of the text
#: between them give their places; they are added up in blocks, so that many matches stay cheap.
SPANS = f"""
flatten(transform(filter(_rules, r -> contains(_lower, r.literal)), r -> flatten(element_at(transform(
    array(zip_with(split(_lower, r.pattern, -1), regexp_extract_all(_lower, r.pattern, 0),
                   (gap, match) -> named_struct('gap', length(gap), 'size', length(match)))),
    pairs -> aggregate(
        transform(sequence(0, size(pairs) - 1, {BLOCK}), b -> slice(pairs, b + 1, {BLOCK})),
        named_struct('at', 0, 'blocks', cast(array() as array<array<{SPAN}>>)),
        (done, block) -> aggregate(
            block, named_struct('at', done.at, 'spans', cast(array() as array<{SPAN}>)),
            (s, x) -> if(x.size is null, s, named_struct('at', s.at + x.gap + x.size, 'spans', concat(s.spans, array(
                named_struct('start', s.at + x.gap, 'back', -(s.at + x.gap + x.size), 'low', -r.priority,
                             'place', r.place, 'label', r.label))))),
            s -> named_struct('at', s.at, 'blocks', concat(done.blocks, array(s.spans)))),
        done -> done.blocks)), 1))))
"""

#: Walks the detections from left to right, the longest first at each place. One is dropped when it lies
#: inside an earlier one of at least its priority; ``reach`` holds how far those of each priority go.
#: Those that stay are collected in blocks, too.
DETECTION = "struct<label:string,start:int,end:int>"
KEPT = f"""
element_at(transform(array(sort_array(_spans)), spans -> aggregate(
    transform(sequence(0, size(spans), {BLOCK}), b -> slice(spans, b + 1, {BLOCK})),
    named_struct('reach', array(0, 0, 0), 'best', 0, 'blocks', cast(array() as array<array<{DETECTION}>>)),
    (done, block) -> aggregate(
        block, named_struct('reach', done.reach, 'best', done.best, 'detections', cast(array() as array<{DETECTION}>)),
        (s, x) -> if(array_max(slice(s.reach, -x.low, 4 + x.low)) >= -x.back, s, named_struct(
            'reach', transform(s.reach, (e, i) -> if(i + 1 = -x.low, greatest(e, -x.back), e)),
            'best', greatest(s.best, -x.low),
            'detections', concat(s.detections, array(named_struct('label', x.label, 'start', x.start, 'end', -x.back))))),
        s -> named_struct('reach', s.reach, 'best', s.best, 'blocks', concat(done.blocks, array(s.detections)))),
    done -> named_struct('best', done.best, 'detections', flatten(done.blocks)))), 1)
"""


def scan_licenses(documents: DataFrame, rules: list[Rule] | None = None,
                  phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """Licence phrases and signatures of every ``doc_id, text`` row.

    ``n_base`` counts the places where a phrase's words stand one after the
    other; ``first_word`` and ``last_word`` are the least and greatest of them, in words
    from 0, or null. ``base_labels`` are the phrases' labels, ``labels`` those of the
    signatures as well, both distinct, sorted and joined by commas. A signature
    inside another of at least its priority is dropped. ``detections`` has
    every other place of a signature, in characters, and ``score`` the
    confidence of the best signature or phrase. Null texts count as empty.
    """
    rules = parse_rules() if rules is None else rules
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    # A dotted capital I becomes two characters in lower case, which would shift all places after it.
    rows = rows.select("*", F.lower(F.replace("_text", F.lit("\u0130"), F.lit("\u0131"))).alias("_lower"), count_words(F.col("_text")).alias("n_words"))

    keywords = sorted({rule.keyword for rule in rules} | {phrase.split()[-1] for phrase, _ in phrases})
    gate = F.lit(False)
    for keyword in keywords:
        gate = gate | F.contains("_lower", F.lit(keyword))
    rows = rows.withColumn("_gate", gate)

    # Texts without any keyword get null here, so that no pattern is tried on them.
    rows = rows.select("*", *[F.when(F.col("_gate"), F.split("_text", _phrase(phrase), -1)).alias(f"_parts{i}")
                              for i, (phrase, _) in enumerate(phrases)],
                       F.when(F.col("_gate"), _rule_table(rules)).alias("_rules"))
    parts = [F.col(f"_parts{i}") for i in range(len(phrases))]
    found = [F.size(p) > 1 for p in parts]
    firsts = [F.when(f, count_words(p[0])) for f, p in zip(found, parts)]
    lasts = [F.when(f, F.col("n_words") - 1 - count_words(F.element_at(p, -1))) for f, p in zip(found, parts)]
    no_strings = F.array().cast("array<string>")
    base = F.array_compact(F.array(*[F.when(f, F.lit(label)) for f, (_, label) in zip(found, phrases)]))
    rows = (rows.select("doc_id", "n_words", "_lower", "_rules",
                        sum((F.when(f, F.size(p) - 1).otherwise(0) for f, p in zip(found, parts)), F.lit(0)).cast("long").alias("n_base"),
                        F.array_min(F.array(*firsts)).alias("first_word"), F.array_max(F.array(*lasts)).alias("last_word"),
                        F.coalesce(base, no_strings).alias("_base"))
            .withColumn("_spans", F.expr(SPANS)).withColumn("_kept", F.when(F.col("_spans").isNotNull(), F.expr(KEPT))))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    score = F.lit(0.0)
    for priority, confidence in sorted(CONFIDENCE.items()):
        score = F.when(F.col("_kept.best") >= priority, confidence).otherwise(score)
    return rows.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("_base")).alias("base_labels"),
        joined(F.concat("_base", F.coalesce("_kept.detections.label", no_strings))).alias("labels"),
        F.greatest(score, F.when(F.col("n_base") > 0, CONFIDENCE[2]).otherwise(0.0)).alias("score"),
        F.coalesce("_kept.detections", F.array().cast(f"array<{DETECTION}>")).alias("detections"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
