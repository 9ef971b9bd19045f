"""Collocations against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from tickframe.llm import phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_collocations(rows: list[tuple], min_count: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(found)
            for width in range(1, 5):
                counts[lang or "und"].update(zip(*(found[i:] for i in range(width))))
    out = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if a >= min_count and len(p) > 1}
        scored = []
        for p, a in often.items():
            if any(100 * b >= 80 * a for q, b in often.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "):
                continue
            score, k = min((2000000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    rng = random.Random(2)
    vocabulary = ["New", "york", "new", "of", "the", "été", "a b", "x-ray", "#", "\x1c"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r\n", " \x0b"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))) for _ in range(400)]
    rows += [("en", "san francisco bay area")] * 40 + [("en", None), (None, ""), ("xx", "once only"), ("en", "long " * 20000), ("de", "z" * 50000)]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(7)
    found = phrases.collocations(docs, min_count=30, most=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 30, 50)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
