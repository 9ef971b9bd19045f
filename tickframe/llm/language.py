"""Language identification with string kernels.

Two texts are as alike as their sets of byte n-grams (one to three bytes, "blended spectrum", presence
only) overlap: K(x, y) = |X & Y| / sqrt(|X| |Y|). Comparing every text with every labelled one would
never end, so a few landmark texts span the space (Nystrom approximation): a text's coordinates are
its kernel values to the landmarks, whitened by the landmarks' own kernel matrix. One ridge regression
per language, against all others, is fitted on those coordinates.

A kernel value to a landmark is a product of presence vectors, so whitening and regression fold into
one weight per n-gram and language, and scoring is one matrix product for a batch of texts.

The kernel sees at most MOST_GRAMS n-grams: those that most landmarks of each language hold, taken from
every language in turn. Landmarks are drawn in turn too, at least two a language where it has so many
texts, so a rare language in its own script is known by its own n-grams.

Defined results: a text that is null or has no letter is ``und`` with score 0; without labelled
texts every language is ``und``. A text without any known n-gram gets the first language with score 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import words
from tickframe.session import prepare

TEXTS_PER_LANGUAGE = 400        # expected number of training texts of each language
LANDMARKS = 200
RIDGE = 1e-3
GRAM_BITS = 24                  # a gram of up to three bytes is its own number
MOST_GRAMS = 12_000
ROWS_AT_ONCE = 256

_codes = np.arange(256)
_letter = (_codes >= 128) | np.isin(_codes | 32, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8))
FOLDED = np.where(_letter, np.where(_codes < 128, _codes | 32, _codes), 32).astype(np.int32)


def grams(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of rows, row of each gram, gram) of slices of texts; grams may repeat."""
    for row, end, data, offsets in words.text_slices(texts, most):
        one = FOLDED[data]
        rows = np.repeat(np.arange(end - row, dtype=np.int32), np.diff(offsets))
        two = (one[:-1] << 8 | one[1:])
        three = (two[:-1] << 8 | one[2:])
        same, near = rows[1:] == rows[:-1], rows[2:] == rows[:-2]
        yield row, end - row, np.concatenate([rows, rows[1:][same], rows[2:][near]]), np.concatenate([one, two[same], three[near]])


def presence(texts: pa.Array, place: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, 0/1 matrix of texts by known grams), a bounded number of rows at a time. ``place``
    gives a gram's column; unknown grams have the last one."""
    for start in range(0, len(texts), ROWS_AT_ONCE):
        for row, n, rows, gram in grams(texts.slice(start, ROWS_AT_ONCE)):
            found = np.zeros((n, width + 1), dtype=np.float32)
            found.ravel()[rows.astype(np.int64) * (width + 1) + place[gram]] = 1
            yield start + row, found[:, :width]


def column_of(known: np.ndarray) -> np.ndarray:
    place = np.full(1 << GRAM_BITS, len(known), dtype=np.int16)
    place[known] = np.arange(len(known))
    return place


def in_turn(languages: list[str]) -> np.ndarray:
    """Places of the texts such that each language's first text comes first, then each one's second."""
    seen: Counter = Counter()
    turns = []
    for name in languages:
        turns.append(seen[name])
        seen[name] += 1
    return np.argsort(np.array(turns, dtype=int), kind="stable")


def common_grams(texts: pa.Array, language: np.ndarray, most: int = MOST_GRAMS) -> np.ndarray:
    """The grams that most texts of each language (a number for each text) hold, from each language in turn."""
    held = [words.distinct((row + rows.astype(np.int64)) << GRAM_BITS | gram) for row, _, rows, gram in grams(texts)]
    pairs = np.concatenate(held)
    only_gram = (1 << GRAM_BITS) - 1
    keys, texts_with = np.unique(language[pairs >> GRAM_BITS] << GRAM_BITS | pairs & only_gram, return_counts=True)
    keys = keys[np.lexsort((keys, -texts_with, keys >> GRAM_BITS))]
    of_language = keys >> GRAM_BITS
    rank = np.arange(len(keys)) - np.searchsorted(of_language, of_language)
    ranked = keys[np.argsort(rank, kind="stable")] & only_gram
    _, first = np.unique(ranked, return_index=True)
    return np.sort(ranked[np.sort(first)[:most]])


def fit_weights(texts: pa.Array, languages: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """(grams, languages, weight of each gram for each language) from labelled texts in random order."""
    names = sorted(set(languages))
    chosen = in_turn(languages)[:max(LANDMARKS, 2 * len(names))]
    landmarks = texts.take(pa.array(chosen))
    known = common_grams(landmarks, np.searchsorted(names, np.array(languages)[chosen]))
    place = column_of(known)

    unit = lambda x: x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    marks = np.concatenate([unit(x) for _, x in presence(landmarks, place, len(known))])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values.max()
    whiten = marks.T @ (vectors[:, good] / np.sqrt(values[good]))
    coordinates = np.concatenate([unit(x) @ whiten for _, x in presence(texts, place, len(known))])
    one_against_rest = (np.array(languages)[:, None] == np.array(names)).astype(float)
    gram_matrix = coordinates.T @ coordinates + RIDGE * len(texts) * np.eye(coordinates.shape[1])
    return known, names, (whiten @ np.linalg.solve(gram_matrix, coordinates.T @ one_against_rest)).astype(np.float32)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = TEXTS_PER_LANGUAGE) -> tuple[np.ndarray, list[str], np.ndarray] | None:
    """The model, from about ``per_language`` texts of each language (null languages are left out).

    Texts are drawn by the hash of their id, at a rate that follows the language's count, so the
    sample stays the same size however large the corpus or a language is.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = labelled.groupBy(F.col(lang_col).alias("known_lang")).agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64(docs[id_col]), F.lit(1 << 30)) / (1 << 30)
    # One short row per language, so every task can hold the counts.
    counted = labelled.join(F.broadcast(counts), labelled[lang_col] == counts["known_lang"])
    sample = counted.select(draw.alias("draw"), counts["known_lang"], labelled[text_col].alias("text"), counts["n"]).where(F.col("draw") * F.col("n") < per_language)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            order = np.random.default_rng(0).permutation(table.num_rows)
            table = table.take(pa.array(order)).combine_chunks()
            known, names, weights = fit_weights(table["text"].chunk(0), table["known_lang"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([names]), pa.array([known.astype(np.int32).tobytes()]), pa.array([weights.tobytes()])],
                                             ["names", "grams", "weights"])

    one_task = sample.repartition(1).sortWithinPartitions("draw", "text")
    rows = one_task.mapInArrow(learn, "names array<string>, grams binary, weights binary").collect()
    if not rows:
        return None
    return (np.frombuffer(rows[0].grams, np.int32), list(rows[0].names),
            np.frombuffer(rows[0].weights, np.float32).reshape(-1, len(rows[0].names)))


def language(text: Column, model: tuple[np.ndarray, list[str], np.ndarray] | None) -> Column:
    """struct(lang_pred, score): the likeliest language and the regression's value for it, 0 to 1."""
    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, names, weights = model
        place = column_of(known)
        for texts in batches:
            values = np.zeros((len(texts), len(names)), dtype=np.float32)
            for row, found in presence(texts, place, len(known)):
                values[row:row + len(found)] = found @ weights / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
            best = values.argmax(axis=1)
            score = np.clip(values[np.arange(len(best)), best], 0, 1).astype(float)
            yield pa.StructArray.from_arrays([pa.array(names).take(pa.array(best)), pa.array(score)], ["lang_pred", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def language_of_documents(spark, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")
