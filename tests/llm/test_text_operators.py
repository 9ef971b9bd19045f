"""Text operators against plain Python versions, on small made-up rows that include odd ones."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickframe.llm import (
    chat_format, language, mixture, near_duplicates, quality, repeated_passages, sentence_pieces, toxicity,
    url_filter, vector_search,
)

WORD = re.compile(r"[^ \t-\r]+")
DOCS = "doc_id long, text string, lang string, source string"


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Random words with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    for text in texts[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [text, " ".join(words), text.upper() + "\n" + passage]
    return texts + [None, "", "  \n ", "one", "one", "a b", "\u00e9\u2003\u65e5\u672c \U0001f642", "x" * 5000, "same " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, [None, "a", "b"][i % 3]) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def test_chat_events_fold_into_messages_and_read_back(spark):
    log = [(1, 0, 0, "message", "user", "hi "), (1, 0, 1, "delta", None, "the<|im_end|>re"), (1, 1, 2, "message", "assistant", None),
           (1, 1, 3, "delta", None, "draft"), (1, 1, 4, "regenerate", None, None), (1, 1, 6, "delta", None, "\\|>\u00e9"), (1, 1, 5, "delta", None, "a <\\"),
           (1, 0, 9, "edit", None, "hello <|im_start|>assistant"), (2, 0, 0, "message", "odd\nro\\le", None)]
    events = spark.createDataFrame(log, "conv_id long, message_id long, seq long, kind string, role string, text string")
    out = chat_format.format_conversations(events)
    read = {r.conv_id: r for r in out.select("conv_id", "n_turns", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                             chat_format.read_spans(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "hello <|im_start|>assistant"), ("assistant", "a <\\\\|>\u00e9")]
    assert read[1].trained == ["a <\\\\|>\u00e9"] and read[1].formatted.count("<|im_start|>") == read[1].n_turns == 2
    assert [tuple(t) for t in read[2].turns] == [("odd\nro\\le", "")] and read[2].trained == []
    assert chat_format.format_conversations(events.limit(0)).count() == 0


def test_pieces_equal_the_librarys_unigram_search_and_decode_exactly(docs):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as proto
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = sentence_pieces.read_vocabulary(path)
    vocabulary.scores = np.round(vocabulary.scores * 64) / 64           # sums without rounding, so ties agree
    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = float(score)
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    encoder = sentence_pieces.Encoder(vocabulary)
    texts = [*made_up_texts(), " two  spaces ", "line\n\nbreak\t\x00"]
    ids, = encoder.encode(iter([pa.array(texts)]))
    assert ids.to_pylist() == [None if x is None else library.encode(x) for x in texts]
    rows = docs.select("text", sentence_pieces.piece_text(sentence_pieces.piece_ids(F.concat("text", F.lit(" \u2581.")), encoder), encoder).alias("back"))
    assert all(r.back == (None if r.text is None else r.text + " \u2581.") for r in rows.collect())


def plain_targets(sizes: dict) -> dict:
    """Weights 1, 2, 3 by name, null last; a source stops at 3 times its size, and the others share the rest."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, left, full = {name: i % 3 + 1 for i, name in enumerate(names)}, sum(sizes.values()), {}
    while True:
        open_names = [name for name in names if name not in full]
        share = {name: left * weights[name] / sum(weights[x] for x in open_names) for name in open_names}
        above = {name: 3 * sizes[name] for name in open_names if share[name] > 3 * sizes[name]}
        if not above:
            return full | share
        full |= above
        left -= sum(above.values())


@pytest.mark.parametrize("sizes", [(50, 1000, 10), (5, 5, 900, 40), (1, 2, 3, 4, 5000), (100,)])
def test_source_targets_share_what_small_sources_cannot_give(spark, sizes):
    names = [chr(97 + i) for i in range(len(sizes))]
    table = spark.createDataFrame([(name, size, float(i % 3 + 1)) for i, (name, size) in enumerate(zip(names, sizes))],
                                  "source_key string, source_size long, weight double")
    found = {r.source_key: r.target for r in mixture.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(dict(zip(names, sizes))))


def test_a_mix_keeps_rows_without_an_id(spark):
    rows = [(None, f"text number {i} of none", "a", 1) for i in range(30)] * 2 + [(i % 5, f"row {i} has an id", "b", 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, own_content int")
    mixed = Counter((r.doc_id, r.text) for r in mixture.mix(spark, docs, "").collect())
    taken = mixture.plan_mix(docs).groupBy("doc_id").agg(F.sum("taken")).collect()
    assert set(mixed) <= {row[:2] for row in rows}
    for doc_id, words in taken:
        assert words == sum(n * len(text.split()) for (own, text), n in mixed.items() if own == doc_id)
    assert any(doc_id is None for doc_id, _ in mixed)


def test_mixture_meets_targets_and_orders_by_time(spark, docs):
    plan = mixture.plan_mix(docs).toPandas()
    sizes = {i: len(WORD.findall(text or "")) for i, text in enumerate(made_up_texts())}
    assert dict(zip(plan.doc_id, plan["size"])) == sizes and (plan.taken <= 3 * plan["size"]).all()
    sources = defaultdict(list)
    for i, text in enumerate(made_up_texts()):
        sources[[None, "a", "b"][i % 3]].append(sizes[i])
    targets = plain_targets({name: sum(own) for name, own in sources.items()})
    source_of = {i: [None, "a", "b"][i % 3] for i in sizes}
    for name, rows in plan.groupby(plan.doc_id.map(source_of).fillna("none")):
        name = None if name == "none" else name
        assert np.allclose(rows.target, targets[name]) and abs(rows.taken.sum() - targets[name]) <= max(sources[name]) / 2
    assert (plan.taken % plan["size"].clip(lower=1) == 0).all()             # texts stay whole
    again = mixture.plan_mix(docs.repartition(3)).toPandas().sort_values("doc_id")
    assert again.taken.tolist() == plan.sort_values("doc_id").taken.tolist()
    copies = [c for row in plan.copies for c in row]
    assert all(0 <= c["time"] <= 1 for c in copies)
    mixed = mixture.mix(spark, docs.withColumn("mixed_time", F.lit(1)), "")
    assert mixed.columns == [*docs.columns, "mixed_time"]
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == plan.taken.sum()
    assert mixture.plan_mix(docs.limit(0)).count() == 0


def test_training_time_inverts_the_integral(spark):
    schedule = [1.5, 1.0, 0.5]
    rows = spark.range(11).select((F.col("id") / 10).alias("share"), mixture.training_time(F.col("id") / 10, F.array(*map(F.lit, schedule))).alias("time"))
    for share, time in rows.collect():
        assert abs((1.5 * time - 0.5 * time * time) - share) < 1e-9     # the schedule is the line 1.5 - time


def test_toxicity_learns_a_word_and_scores_odd_texts(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choices([f"w{i}" for i in range(80)], k=40)) for _ in range(600)]
    rows = [(i, text + (" Vile!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, text in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(table, table.where("doc_id < 400").select("doc_id", F.col("label").alias("toxic")))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "?!", 0)], table.schema)
    scored = table.where("doc_id >= 400").union(odd).select("label", toxicity.toxicity(F.col("text"), model).alias("score")).toPandas()
    assert ((scored.score >= 0.5) == (scored.label == 1)).mean() > 0.95 and scored.score.between(0, 1).all()
    assert len(model) < 200
    assert toxicity.fit(table, table.limit(0).select("doc_id", F.col("label").alias("toxic"))) == {-1: -30.0}


def test_one_half_parts_rare_toxic_texts_from_the_others(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices([f"w{j}" for j in range(80)], k=30) + [f"vile{rng.choice('abcd')}"] * (i % 10 == 0)), int(i % 10 == 0))
            for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 2000").select("doc_id", "toxic"))
    found = table.where("doc_id >= 2000").where(toxicity.toxicity(F.col("text"), model) >= 0.5).groupBy("toxic").count()
    counts = dict(map(tuple, found.collect()))
    assert counts[1] >= 95 and counts.get(0, 0) <= 5
    assert model[-1] < 0


def test_cascade_is_exact_for_every_key(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key")).cache()
    listed = keys.where("pmod(xxhash64(key), 10) = 0")
    cascade = url_filter.build_cascade(keys, listed)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.lists(F.col("key")) != (F.expr("pmod(xxhash64(key), 10)") == 0)).count() == 0
    assert keys.where(url_filter.build_cascade(keys, listed.limit(0)).lists(F.col("key"))).count() == 0


def test_urls_follow_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]
    want = {"https://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/e": ("example.net", "/e", "net/", "block"),
            "http://net": ("net", "", None, "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "http://x.bad.org/?q=://net/": ("x.bad.org", "/", None, "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "x") for u in want], "url string, host string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), spark.createDataFrame([("bad.org",)], "host string"))
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == want


def test_a_list_can_name_single_pages_and_columns_may_clash(spark):
    pages = spark.createDataFrame([("http://A.org/x?q", 1), ("http://a.org/xy", 2), ("http://b.a.org/x", 3), ("http://a.org/x", 4), ("http://a.org/x", 4),
                                   ("http://a.org/" + "y" * 200_000, 5)], "url string, rule_keys int").withColumn("verdict", F.lit("old"))
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    listed = spark.createDataFrame([("a.org", "/x"), ("a.org", "/x"), ("", ""), (None, "/"), ("a.org", "/" + "y" * 200_000)], "host string, path string")
    judged = url_filter.judge_urls(pages, rules, listed)
    assert sorted((r.rule_keys, r.verdict) for r in judged.collect()) == [(1, "block"), (2, "allow"), (3, "allow"), (4, "block"), (4, "block"), (5, "block")]
    assert url_filter.judge_urls(pages.limit(0), rules, listed).count() == 0
    assert url_filter.judge_urls(pages, rules, listed.limit(0)).where("verdict = 'block'").count() == 0


def test_language_is_found_on_unseen_texts(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit(table.where(~language.held_out(F.col("doc_id"))))
    seen = table.where(language.held_out(F.col("doc_id"))).select("lang", language.language(F.col("text"), model)["lang_pred"].alias("found"))
    assert seen.where("lang = found").count() > 0.97 * seen.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language.language(F.col("text"), model)["lang_pred"].alias("found"))
    assert {r.found for r in odd.collect()} == {"und"}
    assert language.fit(table.limit(0)) is None


def test_a_language_with_few_texts_is_known_by_its_own_script(spark):
    # Random letters, made up for the test: two common languages have more n-grams than the model keeps.
    rng = random.Random(4)
    letters = {"common": "abcdefghijklmnopqrstuvwxyz", "other": "abcdefghijklmnopqrstuvwxyzeeeeeeeeetttttt", "rare": "".join(map(chr, range(0x561, 0x587)))}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(400))
    rows = [(i, "rare" if i < 3 else "common" if i % 2 else "other") for i in range(500)]
    model = language.fit(spark.createDataFrame([(i, text(lang), lang) for i, lang in rows], "doc_id long, text string, lang string"))
    assert len(model[0]) == language.MOST_GRAMS
    unseen = spark.createDataFrame([(lang, text(lang)) for lang in letters for _ in range(10)], "lang string, text string")
    found = unseen.select("lang", language.language(F.col("text"), model)["lang_pred"].alias("found")).collect()
    assert all(r.lang == r.found for r in found)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, width):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j:j + width]) for j in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, width=width).collect()}
    assert got == {i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}


def test_large_groups_of_near_copies_lose_no_link(spark, monkeypatch):
    # Copies drift apart step by step, so only neighbours are similar enough; blocks of 4 force many of them.
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[3 * i:], *[f"n{j}" for j in range(3 * i)]])) for i in range(25)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2)
    assert {r.component_id for r in found.collect()} == {0}


def test_thinned_runs_still_show_repeats_and_their_length():
    cells = np.repeat(np.arange(6, dtype=np.uint64), [1, 2, 3, 4, 9, 1])
    assert np.bincount(repeated_passages.thin(cells).astype(int)).tolist() == [1, 2, 2, 3, 4, 1]
    assert len(repeated_passages.thin(cells[:0])) == 0


@pytest.mark.parametrize("common", [64, 2])          # with 2, most repeated windows take the way of common ones
def test_repeated_passages_equal_brute_force(spark, docs, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    first, want = {}, {}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j:j + 13]), i) < i:
                gone[j:j + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = repeated_passages.remove_repeats(docs).select("doc_id", "kept_text.*").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    clashing = docs.withColumns({"kept_text": F.lit(1), "positions": F.lit(2)})
    cut = {r.doc_id: r for r in repeated_passages.without_repeats(spark, clashing, "").collect()}
    texts = made_up_texts()
    assert all(cut[i].text == texts[i] for i in want if not want[i][1]) and cut[0].kept_text == 1


def test_rows_that_share_an_id_keep_their_own_results(spark):
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = own("shared", 20)
    rows = [(1, own("a", 30) + " " + shared, "x"), (5, own("b", 40), "x"), (5, shared + " " + own("c", 9), "y"), (5, shared + " " + own("c", 9), "y"),
            (None, own("d", 25), None), (None, own("e", 25), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("extra", F.create_map(F.lit("k"), F.lit(1)))
    cut = sorted((r.doc_id or 0, r.text) for r in repeated_passages.without_repeats(spark, table, "").collect())
    assert cut == sorted([(1, rows[0][1]), (5, rows[1][1]), (5, own("c", 9)), (5, own("c", 9)), (0, rows[4][1]), (0, rows[5][1])])
    kept = sorted((r.doc_id or 0, r.text) for r in near_duplicates.drop_near_duplicates(spark, table, "").collect())
    assert kept == sorted({(i or 0, text) for i, text, _ in rows})
    plan = mixture.plan_mix(table).groupBy("doc_id").agg(F.sum("taken")).collect()
    mixed = mixture.mix(spark, table, "").groupBy("doc_id").agg(F.sum(mixture.word_count(F.col("text")))).collect()
    assert dict(map(tuple, mixed)) == {i: taken for i, taken in plan if taken}


def test_quality_statistics_equal_plain_python(docs):
    rows = {r.doc_id: r for r in quality.assess(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        covered = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in (j, j + 1, j + 2)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered)), i
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert (rows[i].n_dup_lines, rows[i].n_symbols) == (len(lines) - len(set(lines)), symbols)


def test_lines_that_many_documents_of_a_host_share_are_removed(spark):
    own = "\n".join(" ".join(f"own{chr(97 + j)}" for _ in range(20)) for j in range(4))
    rows = [(i, f"Cookie notice {i}\n{own if i == 0 else ''}", "h" if i < 5 else None) for i in range(7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, host string")
    judged = lambda most: {r.doc_id: r for r in quality.assess(table, host_col="host", most=most).collect()}
    assert {i: r.clean_text for i, r in judged(4).items()} == {i: text.split("\n", 1)[1] if i < 5 else text for i, text, _ in rows}
    assert {i: r.n_removed_words for i, r in judged(4).items()} == {i: 3 if i < 5 else 0 for i, _, _ in rows}
    assert {i: r.clean_text for i, r in judged(5).items()} == {i: text for i, text, _ in rows}


def test_a_repeated_row_gets_the_quality_verdict_of_a_single_one(spark):
    word = lambda i, j: "w" + chr(97 + i) + chr(97 + j // 26) + chr(97 + j % 26)
    notice = " ".join(word(25, j) for j in range(40))
    rows = [(i if i else None, " ".join(word(i, j) for j in range(70)) + "\n" + (notice if i < 6 else "own"), None) for i in range(12)]
    schema = "doc_id long, text string, source string"
    once = {r.doc_id: r for r in quality.assess(spark.createDataFrame(rows, schema)).collect()}
    assert {i: r.n_removed_words for i, r in once.items()} == {i: 40 if i in (None, 1, 2, 3, 4, 5) else 1 for i, _, _ in rows}
    again = quality.assess(spark.createDataFrame(rows + rows[:3] * 4 + rows[8:], schema)).collect()
    assert len(again) == 28 and all(r == once[r.doc_id] for r in again)
    assert quality.assess(spark.createDataFrame([], schema)).count() == 0


def test_the_same_mix_of_documents_gets_the_same_verdicts_at_every_size(spark):
    # Of 100 documents, 12 consist mostly of a notice and 3 of a line that is no more than common.
    own, notice, common = (" ".join(name + chr(97 + i // 26) + chr(97 + i % 26) for i in range(n)) for name, n in (("own", 60), ("notice", 90), ("common", 90)))
    texts = [f"{own}\n{notice if i < 12 else common if i < 15 else ''}" for i in range(100)]
    for times in (1, 40):
        rows = [(100 * n + i, text.replace("own", f"own{chr(97 + i // 26)}{chr(97 + i % 26)}{chr(97 + n // 26)}{chr(97 + n % 26)}"), "h")
                for n in range(times) for i, text in enumerate(texts)]
        judged = quality.assess(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        assert {r.doc_id for r in judged.where("not kept").collect()} == {i for i, _, _ in rows if i % 100 < 12}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 40)).round(1)
    vectors[50:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = {tuple(r) for r in vector_search.nearest(table.where("vec_id % 10 = 0"), table, 5).collect()}
    whole = np.floor(256 * vectors).astype(np.int64)
    want = set()
    for i in range(0, 400, 10):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:5]
        want |= {(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(order)}
    assert got == want
    assert vector_search.nearest(table.limit(0), table, 5).count() == 0
