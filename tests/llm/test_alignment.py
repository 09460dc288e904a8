"""Token alignment, against encoding each text whole and linking its tokens one by one."""
from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm import alignment
from larder.llm.tokens import tokenizer_path

PATHS = [tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")]


def linked(rows):
    import sentencepiece
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = alignment.byte_letters()
    found = []
    for text in rows:
        left = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        right = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in left]
        bytes_b = [bytes.fromhex(b.id_to_piece(i)[3:5]) if re.fullmatch("<0x..>", b.id_to_piece(i))
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in right]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append(([], [], []))
            continue
        groups, i, j, x, y = [([], [])], 0, 0, 0, 0
        while i < len(left) or j < len(right):
            if x <= y and i < len(left):
                groups[-1][0].append(left[i])
                x, i = x + len(bytes_a[i]), i + 1
            else:
                groups[-1][1].append(right[j])
                y, j = y + len(bytes_b[j]), j + 1
            if x == y and groups[-1][1]:
                groups.append(([], []))
        found.append((left, right, groups[:-1]))
    counts, highest = Counter(), defaultdict(int)
    for *_, groups in found:
        counts.update({(p, q) for g, h in groups for p in g for q in h})
    for (p, _), n in counts.items():
        highest[p] = max(highest[p], n)
    out = []
    for left, right, groups in found:
        own = [(p, q) for g, h in groups for p in g for q in h]
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        out.append((len(left), len(right), len(groups), len(own), sum(counts[p] == highest[p[0]] for p in own),
                    sum(counts[p] for p in own), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out


def made_up_texts():
    rng = np.random.default_rng(6)
    words = ["the", "The", "Schifffahrt", "naïve", "don't", "x=1;", "日本語", "𝒳", "<s>", "<|endoftext|>", "foo\nbar", "\n", "a\t",
             "é", " ", "ﬁn", "1234567", "....", "internationalization", "▁", "\x00", "\x1c", "　　", "'s"]
    chance = np.array([9, 9, 6, 3, 3, 3, 2, 1, 1, 1, 3] + [.1] * 3 + [1, .1, 1, 2, 2, 3, .1, .2, .1, .3])
    texts = [" ".join(map(str, rng.choice(words, n, p=chance / chance.sum()))) for n in rng.integers(1, 25, 300)]
    return texts + ["", None, " ", "  ", "a  b", " a", "a ", "\n", texts[0], texts[0], "word " * 4000 + "end", "z" * 20_000]


@pytest.mark.parametrize("chunk_bytes", [1_500, 12_000_000])
def test_alignment_matches_direct_links(spark, chunk_bytes):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = alignment.align_tokenizers(spark, df, *PATHS, chunk_bytes=chunk_bytes).orderBy("doc_id").collect()
    expected = linked(texts)
    assert [tuple(r) for r in got] == [(i, *row) for i, row in enumerate(expected)]
    assert sum(row[0] > 0 for row in expected) > 150 and sum(row[0] == 0 for row in expected) > 3
    assert alignment.align_tokenizers(spark, df.limit(0), *PATHS).count() == 0
    assert alignment.align_tokenizers(spark, df.where("text is null"), *PATHS).collect()[0].n_a == 0
