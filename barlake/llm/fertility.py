"""Quality rules on how well a public vocabulary fits a text.

Prose of a known language takes few tokens per character, hardly ever falls
back to single bytes, and uses its tokens in a typical mixture. What is typical
is read off the corpus itself, language by language. Encoded data, wrong
character sets, word salad and endless repeats fall outside those bands.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import bytetext
from barlake.llm.staging import settle
from barlake.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
REPEAT_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts that the typical values of the script and of the whole corpus count for in those of a language.
PRIOR_TEXTS = 20
#: How far a band reaches beyond the quartiles, in distances between them, and the least such distance of each measure.
BAND_REACH = 2.0
LEAST_SPREAD = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.1}
SYMBOLS = bytetext.byte_class(b"#*$%&|<>")


class Band(NamedTuple):
    """Accepted range of each measure; both ends are accepted."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: Widest bands by language code, and by script for texts of other or unknown language.
BANDS = {
    "en": Band(1.7, 7.0, 0.02, 4.0),
    "de": Band(1.6, 7.0, 0.02, 4.0),
    "fr": Band(1.6, 7.0, 0.02, 4.0),
    "es": Band(1.6, 7.0, 0.02, 4.0),
    "latin": Band(1.4, 8.0, 0.05, 3.5),
    "cyrillic": Band(1.2, 6.0, 0.05, 3.5),
    "cjk": Band(0.3, 2.5, 0.75, 3.5),
    "other": Band(0.3, 8.0, 0.90, 3.0),
}


def script_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Script that most characters of each text belong to, judged by UTF-8 lead bytes."""
    leads = {"latin": range(0xC2, 0xCA), "cyrillic": range(0xD0, 0xD4), "cjk": range(0xE3, 0xEE),
             "other": [*range(0xCA, 0xD0), *range(0xD4, 0xE3), *range(0xEE, 0xF5)]}
    classes = {name: bytetext.byte_class(bytes(lead)) for name, lead in leads.items()}
    letters = bytes(b for b in range(128) if chr(b).isalpha())
    classes["latin"] = classes["latin"] | bytetext.byte_class(letters)
    counts = np.stack([bytetext.per_document(table[data], offsets) for table in classes.values()])
    return np.array(list(classes))[counts.argmax(axis=0)]


def base_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of every text; see :func:`judge_texts`."""
    data, offsets = bytetext.utf8(column)
    n = len(offsets) - 1
    words = bytetext.pieces(data, offsets, bytetext.WHITESPACE)
    in_word = ~bytetext.WHITESPACE[data] & ((data & 0xC0) != 0x80)
    lines = bytetext.pieces(data, offsets, bytetext.NEWLINE)
    held = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    windows, whole = bytetext.shingles(words.hash, words.doc, REPEAT_WORDS)
    again = np.zeros(len(words.hash) + 1, np.int64)
    starts = np.flatnonzero(whole)[_repeated(windows[whole], words.doc[:len(windows)][whole])]
    np.add.at(again, starts, 1)
    covered = np.cumsum(again)
    covered[REPEAT_WORDS:] -= covered[:-REPEAT_WORDS].copy()
    return {
        "n_words": np.bincount(words.doc, minlength=n),
        "word_chars": bytetext.per_document(in_word, offsets),
        "n_symbols": bytetext.per_document(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(lines.doc[held], minlength=n) - _distinct(lines.hash[held], lines.doc[held], n),
        "n_repeat_words": np.bincount(words.doc[covered[:-1] > 0], minlength=n),
    }


def _keys(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return hashes ^ bytetext.mix(doc.astype(np.uint64) + np.uint64(1))


def _repeated(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places whose hash occurs more than once in their document."""
    keys = _keys(hashes, doc)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return np.flatnonzero(out)


def _distinct(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    _, first = np.unique(_keys(hashes, doc), return_index=True)
    return np.bincount(doc[first], minlength=n)


def token_measures(texts: list[str], model: sentencepiece.SentencePieceProcessor, byte_ids: np.ndarray) -> np.ndarray:
    """Tokens, share of byte-fallback tokens and token entropy in bits of every text."""
    out = np.zeros((len(texts), 3))
    for i, ids in enumerate(model.encode(texts, num_threads=1)):
        if ids:
            ids = np.sort(np.array(ids, np.int32))
            ends = np.append(np.flatnonzero(ids[1:] != ids[:-1]) + 1, len(ids))
            share = np.diff(ends, prepend=0) / len(ids)
            out[i] = len(ids), byte_ids[ids].mean(), -(share * np.log2(share)).sum()
    return out


def corpus_bands(measured: DataFrame) -> DataFrame:
    """Limits of each ``band`` by the quartiles of its texts that pass the base rules.

    Up to a quarter of bad texts on either side hardly moves quartiles, so no labels are needed. Quartiles
    are drawn towards those of the band's script, and these towards those of the whole corpus, as if
    20 typical texts of the wider group belonged to the narrower one. So a language with few texts has
    limits too, and its own texts count the more, the more there are.
    """
    typical = measured.where("not base_failed")
    quartiles = [F.count("*").alias("texts"), *[F.percentile_approx(c, [0.25, 0.75]).alias(c) for c in LEAST_SPREAD]]

    def drawn(own, wider: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        weight = own.texts / (own.texts + PRIOR_TEXTS)
        return {c: weight * np.array(own[c]) + (1 - weight) * wider[c] for c in LEAST_SPREAD}

    # One row per script, and one per band of the given bands.
    whole = typical.agg(*quartiles).first()
    corpus = {c: np.array(whole[c] or [0.0, 0.0]) for c in LEAST_SPREAD}
    scripts = {row.script: drawn(row, corpus) for row in typical.groupBy("script").agg(*quartiles).collect()}
    limits = []
    for row in typical.groupBy("band").agg(F.mode("script", True).alias("script"), *quartiles).collect():
        values = drawn(row, scripts[row.script])
        reach = {c: BAND_REACH * max(values[c][1] - values[c][0], least) for c, least in LEAST_SPREAD.items()}
        limits.append((row.band, *map(float, (
            values["chars_per_token"][0] - reach["chars_per_token"], values["chars_per_token"][1] + reach["chars_per_token"],
            values["byte_share"][1] + reach["byte_share"], values["token_entropy"][0] - reach["token_entropy"]))))
    return measured.sparkSession.createDataFrame(
        limits, "band string, min_chars_per_token double, max_chars_per_token double, max_byte_share double, min_entropy double")


def judge_texts(documents: DataFrame, vocabulary: str | None = None, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Counts, token measures and the verdict ``kept`` for ``doc_id, text, lang`` rows.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside
    three-word windows that occur again in the text. ``base_failed`` marks texts
    of under 50 words and those with over half of their words repeated.
    Others are kept when characters per token, the share of byte-fallback
    tokens and the token entropy lie in the band of their language, or of their
    script where the language is null or has no band. ``bands`` are the widest
    ones; :func:`corpus_bands` narrows them by the corpus itself. Null texts count as
    empty, which fails. Repeated rows are judged alike, and an empty table gives an empty result. ``vocabulary`` is a sentencepiece model that
    every executor can read, by default one in the folder that
    ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    bands = dict(bands)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        # Line breaks and tabs have no piece of their own and are no sign of a foreign script.
        white = {f"<0x{b:02X}>" for b in b"\t\n\v\f\r"}
        byte_ids = np.array([model.is_byte(i) and model.id_to_piece(i) not in white for i in range(model.get_piece_size())])
        for batch in bytetext.small_batches(batches, "text"):
            column = batch.column("text")
            base = base_counts(column)
            tokens, byte_share, entropy = token_measures(column.fill_null("").to_pylist(), model, byte_ids).T
            failed = (base["n_words"] < MIN_WORDS) | (100 * base["n_repeat_words"] > MAX_REPEATED_PERCENT * base["n_words"])
            fertility = base["word_chars"] / np.maximum(tokens, 1)
            scripts = script_of(*bytetext.utf8(column))
            names = [lang if lang in bands else script for lang, script in zip(batch.column("lang").to_pylist(), scripts)]
            low, high, most_bytes, least_entropy = np.array([bands[name] for name in names]).T
            fits = (low <= fertility) & (fertility <= high) & (byte_share <= most_bytes) & (entropy >= least_entropy)
            yield pa.record_batch(
                [batch.column("doc_id"), *[pa.array(base[c].astype(np.int64)) for c in counts], pa.array(failed),
                 pa.array(~failed & fits), pa.array(fertility), pa.array(byte_share), pa.array(entropy), pa.array(names, pa.string()),
                 pa.array(scripts.tolist(), pa.string())],
                ["doc_id", *counts, "base_failed", "kept", "chars_per_token", "byte_share", "token_entropy", "band", "script"])

    schema = (f"doc_id {id_type}, {', '.join(c + ' long' for c in counts)}, base_failed boolean, kept boolean, "
              "chars_per_token double, byte_share double, token_entropy double, band string, script string")
    measured = settle(documents.select("doc_id", "text", "lang").mapInArrow(judge, schema))
    typical = F.coalesce(F.col("chars_per_token").between(F.col("min_chars_per_token"), F.col("max_chars_per_token"))
                         & (F.col("byte_share") <= F.col("max_byte_share"))
                         & (F.col("token_entropy") >= F.col("min_entropy")), F.lit(True))
    return (measured.join(F.broadcast(corpus_bands(measured)), "band", "left")
            .withColumn("kept", F.col("kept") & typical).select(measured.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, token measures and verdict of every document."""
    return judge_texts(read_table(spark, folder, "documents"))
