"""Word statistics and token alignment against brute force and whole-text encodings."""

import hashlib
import math
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import language_model, spelling, token_alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "a ", "\n\n x  y", "same words here", "same words here", "x" * 3000, "it's  DON'T 日本 ﬁ ½ é🎉", "▁a", "<|endoftext|> </s> <0x0A>", "\x1c \x85 ก\x00", "word " * 5000]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, repeated rows, and extra columns named like those the operators make."""
    rows = [(i, t, None if i % 2 else 1, "w") for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, n long, pairs string"
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], schema).repartition(3)


# ---------------------------------------------------------------- language model


def test_word_hashes_tell_words_apart(monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK", 50)
    texts = [t or "" for t in TEXTS]
    hashes, ends = language_model.word_hashes(texts)
    words = [w for t in texts for w in [*t.encode().lower().split(), None]]
    assert len(hashes) == len(words) and ends.tolist() == list(accumulate(len(t.encode().split()) + 1 for t in texts))
    seen = dict(zip(words, hashes.tolist(), strict=True))
    assert [seen[w] for w in words] == hashes.tolist() and len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("part_words", [language_model.PART_WORDS, 150])
def test_scores_equal_plain_counting(spark, monkeypatch, part_words):
    monkeypatch.setattr(language_model, "PART_WORDS", part_words)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary[: rng.choice([20, 400])], k=rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    model = language_model.train(docs.where("doc_id < 250"))
    assert (model.n_parts > 1) == (part_words == 150)
    rows = {r.doc_id: r for r in language_model.score(docs, model).collect()}

    split = [[*t.split(), "</s>"] for t in [*texts, ""]]
    words = Counter(w for t in split[:250] for w in t)
    pairs = Counter(p for t in split[:250] for p in pairwise(["</s>", *t]))
    total, alone = sum(words.values()), lambda w: (words[w] + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))
    assert (model.n_tokens, model.n_words) == (total, len(words))
    gaps = []
    for i, text in enumerate(split):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(text), sum(w in words for w in text))
        assert rows[i].base_score == pytest.approx(sum(math.log10(alone(w)) for w in text))
        exact = sum(math.log10((pairs[v, w] + 100 * alone(w)) / (words[v] + 100)) for v, w in pairwise(["</s>", *text]))
        gaps.append(abs(rows[i].score - exact) / len(text))
    assert np.mean(gaps) < 0.02  # counts are rounded to levels


def test_filter_never_undercounts():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 1000, 5000)
    top = language_model.levels(counts)
    middle = language_model.level_counts()
    assert np.all(np.abs(np.log(middle[top] / counts)) < math.log(language_model.LEVEL_BASE))
    assert middle[:4].tolist() == [0, 1, 2, 3]


def test_model_predicts_held_out_texts_better_than_words_alone(spark):
    # Made-up texts in which a word depends on the one before it.
    rng = random.Random(8)
    follow = {i: rng.sample(range(300), 4) for i in range(300)}

    def text():
        words = [rng.randrange(300)]
        while len(words) < 80:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(f"w{i}" for i in words)

    docs = spark.createDataFrame([(i, text()) for i in range(600)], "doc_id long, text string")
    scored = language_model.score(docs.where("doc_id >= 500"), language_model.train(docs.where("doc_id < 500")))
    base, score = scored.agg(F.avg(F.col("base_score") / F.col("n_tokens")), F.avg(F.col("score") / F.col("n_tokens"))).first()
    assert score > base + 0.5


def test_odd_and_missing_texts_have_scores(spark, odd):
    model = language_model.train(odd)
    scored = language_model.score(odd, model)
    assert scored.count() == odd.count() and scored.where("score > 0 OR isnan(score) OR n_tokens < 1").count() == 0
    nothing = language_model.train(odd.limit(0))
    assert nothing.n_tokens == 0 and language_model.score(odd, nothing).where("n_known > 0 OR isnan(score)").count() == 0
    assert language_model.score(odd.limit(0), model).count() == 0


# ---------------------------------------------------------------- token alignment


def whole_text_groups(aligner, text):
    """Groups of ids found on encodings of the whole text, or None where the bytes differ."""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    shared, groups, i, j = set(a_ends) & set(b_ends), [], 0, 0
    for end in sorted(shared):
        x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    links = Counter()
    for k, (start, end) in enumerate(zip([0, *a_ends], a_ends)):
        links.update((a[k], b[m]) for m, (s, e) in enumerate(zip([0, *b_ends], b_ends)) if s < end and start < e) if len(a) < 500 else None
    return groups, links


@pytest.mark.parametrize("part_pairs", [token_alignment.PART_PAIRS, 40])
def test_alignment_equals_whole_text_encodings(spark, monkeypatch, part_pairs):
    monkeypatch.setattr(token_alignment, "PART_PAIRS", part_pairs)
    rng = random.Random(6)
    short = [t for t in TEXTS if not t or len(t) < 1000]
    texts = short + ["".join(rng.choices(["a", "the", "é", " ", "  ", "日", "🎉", "\n", "'s", "ꙮ", "Zq", "1"], k=rng.randrange(40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in token_alignment.alignment_report(docs, A, B).collect()}
    aligner = token_alignment.TokenAligner(A, B)
    wanted = [whole_text_groups(aligner, text or "") for text in texts]
    n_docs = Counter(pair for found in wanted if found for pair in found[1])
    most = {}
    for (a, _), n in n_docs.items():
        most[a] = max(n, most.get(a, 0))
    for i, found in enumerate(wanted):
        row = rows[i]
        if found is None:
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups_sha256) == (0, 0, 0, 0, 0, 0, "")
            continue
        groups, links = found
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row.groups_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (row.n_groups, row.n_links) == (len(groups), links.total())
        assert row.n_best == sum(n for pair, n in links.items() if n_docs[pair] == most[pair[0]])
        assert row.count_sum == sum(n * n_docs[pair] for pair, n in links.items())


def test_groups_cover_the_text(spark, odd):
    rows = token_alignment.aligned_groups(odd, A, B).collect()
    assert len(rows) == odd.count()
    for row in rows:
        text = TEXTS[row.doc_id] if row.doc_id is not None else "no id"
        if row.groups:
            edges = [0, *[g.end for g in row.groups]]
            assert [g.start for g in row.groups] == edges[:-1] and edges[-1] == len((" " + text).encode())
        else:
            assert not text or "▁" in text
    assert token_alignment.alignment_report(odd, A, B).count() == odd.count()
    assert token_alignment.alignment_report(odd.limit(0), A, B).count() == 0


# ---------------------------------------------------------------- spelling variants


def one_apart(a, b):
    """True if one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(12)
    words = {"".join(rng.choices("aabé𝄞", k=rng.randrange(1, 8))): rng.choice([1, 2, 3, 4, 8, 16, 40]) for _ in range(500)}
    words |= {"": 5, "x" * 4000: 9, "x" * 4001: 2}
    rows = [(w, n - 1) for w, n in words.items()] + [(w, 1) for w in words] + [(None, 3), ("zzzzz", None)]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(4)).collect()}
    assert got.keys() == words.keys()
    forms = {}
    for w, n in words.items():
        near = [v for v in words if abs(len(v) - len(w)) < 2 and one_apart(v, w)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best is not None and words[best] >= 2 * n else None
        form_n = words[best] if forms[w] is not None else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n, len(near), forms[w], form_n)
    for w in words:
        root = w
        while forms[root] is not None:
            root = forms[root]
        assert got[w].root == root
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long, number int")).count() == 0
