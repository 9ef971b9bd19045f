"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal updates.

A text's features are its distinct words, word pairs and pairs with one word between, hashed to a
fixed number of slots. FTRL-proximal gives every slot its own learning rate and, by its L1 term,
leaves all but the telling slots at exactly zero, so the model is a short list of weights that every
task can hold. Scores come from the text alone.

The L1 term also pulls the scores of toxic texts towards the intercept, which lies far below one half
where toxic texts are rare. So a fifth of the labelled rows is kept out of the fit, and the intercept is
moved until a score of 0.5 parts the two kinds among them with the fewest errors.

Defined results: a text without words (null, empty, only punctuation) gets the score of the
intercept; without labelled rows of both kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import words
from tickframe.session import prepare

SLOT_BITS = 22
TRAINING_ROWS = 20_000          # labelled documents the model is fitted on, at most
CALIBRATION = 5                 # one labelled document in so many sets the intercept instead of the weights
SEEN_IN = 5                     # slots in fewer training documents are left out
ALPHA, BETA, L1, L2, PASSES = 0.3, 1.0, 8.0, 1.0, 3

_codes = np.arange(256)
SEPARATORS = (_codes < 128) & ~np.isin(_codes, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of rows, row of each feature, slot of each feature) of slices of texts."""
    for row, end, data, offsets in words.text_slices(texts):
        found = words.split(data, offsets, SEPARATORS, words.LOWER)
        rows = np.repeat(np.arange(end - row), np.diff(found.first))
        hashes, all_rows = [found.hashes], [rows]
        for gap in (1, 2):
            inside = rows[gap:] == rows[:-gap]
            pairs = found.hashes[:-gap] * np.uint64(0xA24BAED4963EE407 + 2 * gap) + found.hashes[gap:]
            hashes.append(words.mix(pairs[inside]))
            all_rows.append(rows[gap:][inside])
        yield row, end - row, np.concatenate(all_rows), (np.concatenate(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, slots: int) -> tuple[np.ndarray, float]:
    """Weights per slot, and the intercept, after a few passes over binary examples; slots below 0 are unknown."""
    z, n = np.zeros(slots + 1), np.zeros(slots + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == slots, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for known, label in zip(examples, labels):
            at = np.append(known[known >= 0], slots)
            own = weights(at)
            step = 1 / (1 + np.exp(-np.clip(own.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + step * step) - np.sqrt(n[at])) / ALPHA
            z[at] += step - rate * own
            n[at] += step * step
    final = weights(np.arange(slots + 1))
    return final[:-1], float(final[-1])


def best_shift(scores: np.ndarray, labels: np.ndarray, intercept: float) -> float:
    """What to add to scores so that their sign tells the labels with the fewest errors; 0 unless both
    labels occur. Of equally good shifts, the middle. The intercept, the score of a text without words,
    stays negative."""
    if len(np.unique(labels)) < 2:
        return 0.0
    order = np.argsort(scores, kind="stable")
    scores, labels = scores[order], labels[order]
    ends = np.concatenate([[scores[0] - 1], scores, [scores[-1] + 1]])
    cuts = (ends[1:] + ends[:-1]) / 2
    errors = np.append(0, np.cumsum(labels)) + np.append(np.cumsum(1 - labels[::-1])[::-1], 0)
    # No cut lies between equal scores, and none below the score of a text without words.
    allowed = (ends[1:] > ends[:-1]) & (cuts > intercept)
    if not allowed.any():
        return 0.0
    best = cuts[allowed & (errors == errors[allowed].min())]
    return -float(best[0] + best[-1]) / 2


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", rows: int = TRAINING_ROWS) -> dict[int, float]:
    """{slot: weight} of the toxicity model; the intercept is at slot -1.

    Learns from at most ``rows`` labelled documents, those whose ids hash lowest. Only their slots
    meet in the one task that fits; null labels are left out.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label")).orderBy(
        F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows)
    # At most ``rows`` pairs of numbers, so every task can hold them.
    texts = docs.join(F.broadcast(chosen), docs[id_col] == chosen["labelled_id"]).select(
        chosen["labelled_id"], chosen["label"], docs[text_col].alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for _, n, rows, slot in features(batch["text"]):
                pairs = words.distinct((rows << SLOT_BITS) | slot)
                cuts = np.searchsorted(pairs >> SLOT_BITS, np.arange(n + 1))
                own = (pairs & ((1 << SLOT_BITS) - 1)).astype(np.int32)
                slots += [own[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["labelled_id"], batch["label"], pa.array(slots, pa.binary())], ["id", "label", "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        labels = np.concatenate([batch["label"].to_numpy() for batch in batches])
        kept_out = np.zeros(len(labels), dtype=bool)
        for label in (0, 1):
            kept_out[np.flatnonzero(labels == label)[CALIBRATION - 1::CALIBRATION]] = True
        # One array for all documents: it goes back to the system whole, which many small ones would not.
        sizes = np.concatenate([pc.binary_length(batch["slots"]).to_numpy() for batch in batches]) // 4
        every = np.frombuffer(b"".join(x.as_buffer() for batch in batches for x in batch["slots"]), np.int32)
        del batches
        ends = np.cumsum(sizes)
        seen = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        for start, end, out in zip(ends - sizes, ends, kept_out):
            if not out:
                seen[every[start:end]] += 1
        known = np.flatnonzero(seen >= SEEN_IN)
        place = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        place[known] = np.arange(len(known))
        every = place[every]
        documents = [every[start:end] for start, end in zip(ends - sizes, ends)]
        examples = [own for own, out in zip(documents, kept_out) if not out]
        weights, intercept = ftrl(examples, labels[~kept_out], len(known))
        weight_of = np.append(weights, 0)               # unknown slots are at -1
        scores = np.array([intercept + weight_of[own].sum() for own, out in zip(documents, kept_out) if out])
        intercept += best_shift(scores, labels[kept_out], intercept)
        on = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(known[on], -1).astype(np.int32)), pa.array(np.append(weights[on], intercept))], ["slot", "weight"])

    examples = texts.mapInArrow(extract, f"id {dict(chosen.dtypes)['labelled_id']}, label int, slots binary")
    model = examples.repartition(1).sortWithinPartitions(F.xxhash64("id", F.lit(1)), "id", "slots").mapInArrow(learn, "slot int, weight double")
    return {row.slot: row.weight for row in model.collect()} or {-1: -30.0}


def toxicity(text: Column, model: dict[int, float]) -> Column:
    """The probability, 0 to 1, that a text is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        slots = [x for x in model if x >= 0]
        weights[slots] = [model[x] for x in slots]
        for texts in batches:
            total = np.full(len(texts), model[-1])
            for row, n, rows, slot in features(texts):
                on = np.flatnonzero(weights[slot])
                pairs = words.distinct((rows[on] << SLOT_BITS) | slot[on])
                total[row:row + n] += np.bincount(pairs >> SLOT_BITS, weights[pairs & ((1 << SLOT_BITS) - 1)], n)
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Score of every document, from a model that has not seen the labels of a fifth of them."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more."""
    model = fit(docs, prepare(spark).read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity(docs["text"], model) < 0.5)
