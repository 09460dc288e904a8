"""Collocations, against counting every phrase directly."""
from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm import phrases

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def mined(rows, least, longest, covered, best):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            inside = any(len(q) > len(p) and 100 * b >= covered * a
                         and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items())
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(v for p, v in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -score)
                for i, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return out


def made_up_texts():
    rng = np.random.default_rng(4)
    words = ["The", "cat", "sat", "Über", "x", "naïve", "x\x1cy", " ", "日本", "𝒳", "no"]
    chance = np.array([8, 4, 4, 2, 6, 1, 1, 1, 1, 1, 3]) / 32
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! ", "\x0b", "\r\n"]
    texts = ["".join(str(w) + str(g) for w, g in zip(rng.choice(words, n, p=chance), rng.choice(gaps, n)))
             for n in rng.integers(0, 60, 150)]
    texts += ["new york city hall " * 9, "a b c d e " * 7 + "a b", "the " * 3000, "", " ", "...", None, texts[3], texts[3]]
    langs = [str(x) if x != "none" else None for x in rng.choice(["en", "de", "none", "und", "a\tb"], len(texts))]
    return [(i, t, lang, "clash") for i, (t, lang) in enumerate(zip(texts, langs))]


@pytest.mark.parametrize("least,longest,covered,best", [(3, 4, 80, 2000), (2, 3, 50, 15), (30, 4, 80, 2000), (2, 2, 80, 9)])
def test_phrases_match_direct_counts(spark, least, longest, covered, best):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, n string").repartition(5)
    got = [tuple(r) for r in phrases.mine_phrases(spark, df, least, longest, covered, best).collect()]
    assert sorted(got) == sorted(mined(rows, least, longest, covered, best)) and got


def test_no_texts_give_no_phrases(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", "en")], "doc_id long, text string, lang string")
    assert phrases.mine_phrases(spark, df).count() == 0
    assert phrases.mine_phrases(spark, df.limit(0)).count() == 0
