"""SentencePiece tokens by unigram Viterbi: encoding, and decoding back to the same text.

A text is cut into pieces of a given vocabulary so that the sum of their log scores is largest. The
pieces lie in a double-array trie over UTF-8 bytes; spaces become the marker U+2581, one is put in
front, and a character without a piece falls back to its bytes. As no piece continues after a space
or over a line break, each word is cut on its own: new words of a batch go through the Viterbi search
together, one byte position at a time in NumPy, and a bounded memory keeps frequent words' results.

Defined results: null gives null, an empty text has no tokens. A marker character that stands in the
text itself is written as bytes, so decoding restores every text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import words
from tickframe.session import prepare

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
WORDS_KEPT = 200_000


@dataclass
class Vocabulary:
    """Pieces and log scores by id. ``byte_ids`` has the id of each byte's piece, or is empty."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int = 0
    usable: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))


def read_vocabulary(path: str, ranked: bool = True) -> Vocabulary:
    """Vocabulary of a ``.model`` file. With ``ranked`` its scores are ranks, as in files of merges,
    and become log frequencies by Zipf's law; else they are log scores already."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    scores = np.array([model.get_score(i) for i in ids])
    byte = [i for i in ids if model.is_byte(i)]
    usable = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    return Vocabulary([model.id_to_piece(i) for i in ids], -np.log(2.7 - np.minimum(scores, 0)) if ranked else scores,
                      np.array(sorted(byte, key=lambda i: int(model.id_to_piece(i)[1:-1], 16))), model.unk_id(), usable)


class Trie:
    """Double-array trie: the child of state s over byte c is base[s] + c if check there says s."""

    def __init__(self, keys: list[tuple[bytes, int]]) -> None:
        children: list[dict[int, int]] = [{}]
        ends = {}
        for key, value in keys:
            node = 0
            for code in key:
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                node = children[node][code]
            ends[node] = value
        size = 2 * len(children) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.check[0] = -2
        place, single, several = {0: 0}, 1, 1           # where the search for a free place goes on
        for node, below in enumerate(children):         # parents come before their children
            state = place[node]
            self.value[state] = ends.get(node, -1)
            if not below:
                continue
            codes = np.fromiter(below, np.int64)
            if len(codes) == 1:
                while self.check[single] != -1 or single <= codes[0]:
                    single += 1
                base = single - codes[0]
            else:
                while not len(bases := self._bases(several, codes)):
                    several += 1024
                base = bases[0]
            self.base[state] = base
            self.check[base + codes] = state
            place.update((child, base + code) for code, child in below.items())

    def _bases(self, start: int, codes: np.ndarray) -> np.ndarray:
        """Bases from ``start`` on at which all of a node's children find a free place."""
        if start + 2048 > len(self.check):
            more = len(self.check)
            self.base, self.value = np.append(self.base, np.zeros(more, np.int32)), np.append(self.value, np.full(more, -1, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))
        bases = np.arange(start, start + 1024)
        return bases[(self.check[bases[:, None] + codes] == -1).all(axis=1)]


class Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        used = [(p, i) for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i] and p]
        self.trie = Trie([(p.encode(), i) for p, i in used])
        self.longest = max((len(p.encode()) for p, _ in used), default=1)
        self.unknown_score = min((vocabulary.scores[i] for _, i in used), default=0.0) - UNKNOWN_PENALTY
        crossing = any(MARKER in p.lstrip(MARKER) or "\n" in p for p, _ in used)
        self.cut = re.compile("(?s).+" if crossing else f" *[^ \n{MARKER}]+|\n|{MARKER}| +").findall

    def words_to_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the best pieces of each word, one word after the other."""
        raw = [x.encode() if x == MARKER else x.replace(" ", MARKER).encode() for x in texts]
        order = np.argsort([-len(x) for x in raw], kind="stable")
        size = np.array([len(raw[i]) for i in order], dtype=np.int64)
        heads = np.cumsum(size + 1) - size - 1
        data = np.frombuffer(b"\0".join(raw[i] for i in order) + b"\0" * (self.longest + 1), np.uint8).astype(np.int32)
        literal = np.array([texts[i] == MARKER for i in order])
        best, piece, back = np.full(len(data) + 1, -np.inf), np.zeros(len(data) + 1, np.int32), np.zeros(len(data) + 1, np.int32)
        best[heads] = 0
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.vocabulary.scores
        counts = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
        for i, active in enumerate(counts):
            start = heads[:active] + i
            begins = (data[start] & 0xC0) != 0x80
            start = start[begins]
            lead = data[start]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(len(start), dtype=bool)
            who = np.flatnonzero(~literal[:active][begins])
            at, state = start[who], np.zeros(len(who), np.int32)
            for depth in range(1, self.longest + 1):
                following = base[state] + data[at + depth - 1]
                good = check[following] == state
                at, state, who = at[good], following[good], who[good]
                if not len(at):
                    break
                found = value[state]
                hit = np.flatnonzero(found >= 0)
                ids, source = found[hit], at[hit]
                single[who[hit[width[who[hit]] == depth]]] = True
                score = best[source] + scores[ids]
                better = score > best[source + depth]
                target = source[better] + depth
                best[target], piece[target], back[target] = score[better], ids[better], depth
            alone = ~single
            source, wide = start[alone], width[alone]
            score = best[source] + self.unknown_score
            better = score > best[source + wide]
            source, wide, target = source[better], wide[better], source[better] + wide[better]
            best[target] = score[better]
            if len(self.vocabulary.byte_ids):           # one step back a byte, through the character
                for step in range(1, 5):
                    inside = source[wide >= step]
                    piece[inside + step], back[inside + step] = self.vocabulary.byte_ids[data[inside + step - 1]], 1
            else:
                piece[target], back[target] = self.vocabulary.unknown_id, wide
        return self._trace(order, heads, size, piece, back)

    @staticmethod
    def _trace(order: np.ndarray, heads: np.ndarray, size: np.ndarray, piece: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the links from every word's end to its head."""
        who, at, steps = np.flatnonzero(size > 0), (heads + size)[size > 0], []
        number = np.zeros(len(size), np.int64)
        while len(who):
            steps.append((who, piece[at]))
            number[who] += 1
            at = at - back[at]
            on = at > heads[who]
            who, at = who[on], at[on]
        lengths = np.zeros(len(size), np.int64)
        lengths[order] = number
        bounds = np.append(0, np.cumsum(lengths))
        ids = np.zeros(bounds[-1], np.int32)
        for i, (who, found) in enumerate(steps):
            ids[bounds[order[who] + 1] - 1 - i] = found
        return ids, bounds

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        store, bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)
        for texts in batches:
            parts, ends = [], [0]
            for row, end, _, _ in words.text_slices(texts):
                cut = [self.cut(" " + x) if x else [] for x in texts.slice(row, end - row).to_pylist()]
                if len(known) > WORDS_KEPT:
                    known, store, bounds = {}, store[:0], bounds[:1]
                new = list({x for chunk in cut for x in chunk}.difference(known))
                if new:
                    ids, cuts = self.words_to_ids(new)
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    store, bounds = np.append(store, ids), np.append(bounds, bounds[-1] + cuts[1:])
                at = np.array([known[x] for chunk in cut for x in chunk], dtype=np.int64)
                lengths = bounds[at + 1] - bounds[at]
                totals = np.append(0, np.cumsum(lengths))
                parts.append(store[np.repeat(bounds[at] - totals[:-1], lengths) + np.arange(totals[-1])])
                ends.extend((ends[-1] + totals[np.cumsum([len(chunk) for chunk in cut])]).tolist())
            ids = pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids, mask=texts.is_null())

    def decode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        raw = [p.replace(MARKER, " ").encode() if self.vocabulary.usable[i] else b"" for i, p in enumerate(self.vocabulary.pieces)]
        for code, i in enumerate(self.vocabulary.byte_ids):
            raw[i] = bytes([code])
        get = raw.__getitem__
        for rows in batches:
            yield pa.array([None if ids is None else b"".join(map(get, ids.tolist()))[1:].decode("utf-8", "replace")
                            for ids in (x.values.to_numpy() if x.is_valid else None for x in rows)], pa.string())


def piece_ids(text: Column, encoder: Encoder) -> Column:
    """The token ids of a text, an array of int."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoder.encode(batches)

    return encode(text)


def piece_text(ids: Column, encoder: Encoder) -> Column:
    """The text that token ids stand for."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoder.decode(batches)

    return decode(ids)


def default_encoder() -> Encoder:
    """Encoder for the vocabulary ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return Encoder(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def tokenized_documents(spark, folder: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    encoder = default_encoder()
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", piece_ids(F.col("text"), encoder).alias("token_ids")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", piece_text(F.col("token_ids"), encoder).alias("text"))


def with_piece_ids(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with each text's token ids in a further column."""
    prepare(spark)
    return docs.withColumn("token_ids", piece_ids(docs["text"], default_encoder()))
