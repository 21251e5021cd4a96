"""Corpus operators against brute force, other encoders and odd rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from paymart.llm import byte_bpe, components, decontamination, fingerprints, language, licences, near_dups, quality, sharding, token_store, wrappers

SCHEMA = "doc_id long, text string, lang string, source string, path string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "\n\n a  b", "a", "same words here again", "same words here again", "x" * 5000, "word " * 20000,
             "it's  DON'T", "日本語 １２ ½", "\x1c \x85 é🎉 ", "All rights reserved. CC BY 4.0", "|||"]


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with nulls in every column, repeated rows and a column the operators don't know."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "h", "p") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, odd, empty):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = sharding.shard_documents(docs).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 100 < sum(r.grown_shard == 16 for r in rows) < 400
    assert sharding.shard_documents(odd).count() == odd.count() and sharding.shard_documents(empty).count() == 0


def test_every_growth_step_takes_rows_only_into_the_new_shard(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before, after = (sharding.shard_documents(docs, 16, joined).select("doc_id", "shard", "grown_shard").collect() for joined in (7, 8))
    assert {r.doc_id: r.grown_shard for r in before} == {r.doc_id: r.shard for r in after}
    assert all(r.grown_shard in (r.shard, 23) for r in before) and {r.shard for r in after} == set(range(24))


def test_weight_change_moves_rows_only_through_that_subtree(spark):
    leaf = lambda s, w=1.0: sharding.Node(f"shard{s}", shard=s, own_weight=w)
    tree = lambda w: sharding.Node("root", (sharding.Node("r0", (leaf(0), leaf(1))), sharding.Node("r1", (leaf(2), leaf(3, w)))))
    ids = spark.range(3000).withColumnRenamed("id", "k")
    both = sharding.assign_shards(sharding.assign_shards(ids, "k", tree(1.0), "a"), "k", tree(3.0), "b")
    assert both.where("a <> b AND a < 2 AND b < 2").count() == 0
    assert both.where("a <> b AND b < 2").count() == 0


def test_near_duplicate_groups_equal_brute_force(spark, odd, empty):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(500)}" for _ in range(400)]
        texts += [" ".join(words), " ".join([*words[:-1], "changed"]), " ".join(["other", *words[1:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_dups.near_duplicate_groups(docs).collect()}
    prints = [near_dups.simhash(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert near_dups.near_duplicate_groups(odd).count() == odd.count()
    kept = near_dups.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.where("text = 'same words here again'").count() == 1
    assert near_dups.drop_near_duplicates(empty).count() == 0


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds, write = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, label: rounds.append(label) or write(df, label))
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = components.connected_components(chain.union(spark.createDataFrame([(-5, -7)], chain.schema)))
    assert roots.count() == 1003 and roots.select("root").distinct().count() == 2
    assert rounds.count("contraction") <= 20


def test_hot_anchors_lose_no_link(spark, monkeypatch):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    values = sorted({base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(v,) for v in signed], "fp long")
    monkeypatch.setattr(near_dups, "HOT_ANCHOR", 10)
    roots = near_dups.connected_components(near_dups.links(nodes)).select("root").distinct().count()
    assert roots == 1


def test_fingerprint_search_equals_brute_force(spark, odd, empty):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = sorted({b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(6))) for b in base for _ in range(8)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in signed], "fp long")
    got = {(r.query_fp, r.fp) for r in fingerprints.within_radius(table, table).collect()}
    assert got == {(a, b) for a, x in zip(signed, values) for b, y in zip(signed, values) if (x ^ y).bit_count() <= 3}
    prints = fingerprints.fingerprints(odd, ["doc_id"])
    assert prints.count() == len(ODD_TEXTS) + 1
    by_id = {r.doc_id: r.fp for r in prints.collect()}
    assert by_id[5] == by_id[6] and by_id[0] == by_id[1] == 0
    assert fingerprints.fingerprints(empty, ["doc_id"]).count() == 0


def test_bpe_equals_the_tiktoken_library(spark, odd, empty):
    ranks = byte_bpe.read_ranks(RANKS)
    known = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(" \n\t\x1c\x85a'sé1,.", k=rng.randrange(30))) for _ in range(2000)]
    coder = byte_bpe.BytePairCoder(ranks)
    for text, ids in zip(texts, coder.encode_all(texts), strict=True):
        assert ids == known.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
    coded = byte_bpe.encoded_documents(odd, RANKS)
    assert coded.count() == odd.count() and coded.where("NOT round_trip").count() == 0
    assert byte_bpe.token_digests(empty, RANKS).count() == 0


def test_token_blocks_round_trip_with_outliers():
    rng = np.random.default_rng(2)
    for n in (1, 1023, 1024, 1025, 5000):
        ids = rng.integers(10, 300, n).astype(np.uint32)
        ids[rng.random(n) < 0.01] = 4_000_000_000
        data, starts = token_store.pack_blocks(ids)
        assert np.array_equal(np.concatenate([token_store.unpack_block(data, s) for s in starts])[:n], ids)


def test_token_files_keep_order_and_ids(spark, odd, empty):
    docs = odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    got = token_store.read_documents(token_store.write_tokens(docs, VOCABULARY, 2, n_shards=3)).orderBy("doc_id").collect()
    encoder = token_store.WordEncoder(VOCABULARY)
    start = 0
    for row, text in zip(got, ODD_TEXTS, strict=True):
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_store.read_documents(token_store.write_tokens(empty, VOCABULARY, 2)).count() == 0


def test_edited_benchmark_passages_are_found(spark, odd, empty):
    rng = random.Random(4)
    item = " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(40))
    edited = item[:50] + "zz" + item[53:120] + item[122:]
    docs = spark.createDataFrame([(1, f"before {item.upper()} after"), (2, f"x {edited} y"), (3, item[: len(item) // 2]), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_passages(docs, items).collect()}
    assert found.keys() == {(1, 7), (2, 7)} and found[1, 7] == 0 and 0 < found[2, 7] <= 5
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4}
    assert decontamination.drop_contaminated(odd, items).count() == odd.count()
    assert decontamination.find_passages(empty, items.limit(0)).count() == 0


def test_licence_phrases_equal_a_plain_scan(spark, odd, empty):
    texts = ["CC BY cc-by", "All rights  RESERVED.", "general public license version 3", "licensed under the GNU general public license version 3",
             "Released under the MIT License.", "cc", "by cc", "rights reserved all", " .All rights reserved", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.licence_report(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [k for p in licences.PHRASES for k in range(len(words)) if words[k : k + len(p.words)] == p.words]
        assert (got[i].n_words, got[i].n_base, got[i].first_word) == (len(words), len(places), min(places, default=None))
    assert got[3].labels == "gpl,gpl-3" and got[3].score == pytest.approx(1.0) and got[4].labels == "mit"
    assert licences.licence_report(odd).count() == odd.count() and licences.licence_report(empty).count() == 0


def test_changed_notices_are_found_and_lone_key_phrases_are_not(spark):
    mit = next(n for n in licences.NOTICES if n.label == "mit" and len(n.words) > 20)
    changed = mit.text.replace("any person obtaining a copy of", "everybody who gets hold of").replace("modify, merge, publish, ", "")
    texts = [f"Intro.\n{mit.text}.", f"word {changed} and more", "Permission is hereby granted, free of charge.", "I like the MIT License.",
             "CC BY-NC", "This text is licensed under the terms of the GNU General Public License version 3", "all rights reserved " * 3000]
    got = {r.doc_id: r for r in licences.licence_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].labels for i in range(7)] == ["mit", "mit", "", "", "cc-by", "gpl,gpl-3", "reserved"]
    assert got[0].score == pytest.approx(1.0) and 0.5 < got[1].score < 1 and got[6].n_base == 3000


# Made-up pages of two sites, one with an article element and one without.
PAGE = """<html lang="en"><head><title>T</title><script>x("<p>")</script></head><body><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title {0}</h1><p>First &amp; best {0}<br>line<p>Second  {0}</p>
<div id="comments"><p>Nice!</p></div></article><aside>More</aside><footer>Bye</footer>"""
PLAIN = "<body><div>Site name</div><div><p>Story {0} one</p><p>Story {0} two</p></div><form>Search<input></form><div>Site name</div>"


def test_page_texts(spark):
    rows = [(i, "http://a.example.de/x", PAGE.format(i)) for i in range(3)] + [(i, "https://b.example/y", PLAIN.format(i)) for i in range(3, 6)]
    pages = spark.createDataFrame([*rows, (6, None, None), (7, "bad", ""), (8, "http://c", "only text"),
                                   (9, "http://a.example.de/z", "<nav>Home</nav><div><p>Old layout</p></div><footer>Bye</footer>")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_text(pages).collect()}
    assert got[1] == "Title 1\nFirst & best 1 line\nSecond 1"
    assert "Story 4 one\nStory 4 two" in got[4] and "Search" not in got[4]
    assert got[9] == "Old layout"
    assert got[6] == got[7] == "" and got[8] == "only text"
    assert wrappers.extract_text(pages.limit(0)).count() == 0


def test_only_texts_on_several_pages_are_left_out(spark):
    links = "<ul><li>Home</li><li>About</li></ul>"
    one, two = f"{links}<section><p>Story one</p></section>", f"{links}<section><p>Story two</p></section><dl><dd>Only here</dd></dl>"
    rows = [("http://a.example", "<h1>Title</h1><div><p>A</p><p>B</p></div>"), ("http://b.example", f"{links}<section><p>Single</p></section>"),
            ("http://c.example/1", one), ("http://c.example/2", two), ("http://c.example/copy", f"<!-- copy -->{two}")]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    for parts in (1, 5):
        got = {r.page_id: r.text for r in wrappers.extract_text(pages.repartition(parts)).collect()}
        assert got == {0: "Title\nA\nB", 1: "Home\nAbout\nSingle", 2: "Story one", 3: "Story two\nOnly here", 4: "Story two\nOnly here"}


def test_marks_around_and_in_an_article_keep_its_text():
    def text(html):
        return wrappers.main_text(wrappers.blocks(html), [])

    story = '<header class="entry-header"><h1>Headline</h1></header><p>A long enough story</p><div class="share">Share</div>'
    whole = ["Headline", "A long enough story"]
    assert text(f'<body class="has-sidebar"><article>{story}</article><div class="sidebar">Links</div>') == whole
    assert text(f'<div class="with-sidebar"><article class="post category-social">{story}</article><div class="related"><article>Next</article></div></div>') == whole
    assert text(f'<main id="main"><div class="no-sidebar"><article>{story}</article></div></main>') == whole
    assert text('<body class="sidebar-left"><div class="has-sidebar"><p>No article element</p></div>') == ["No article element"]
    assert text('<div><p>The post itself</p></div><div id="comments"><article>Nice!</article></div>') == ["The post itself"]


def test_wrapper_has_optional_and_repeated_groups_and_slots():
    one = wrappers.page_wrapper([("a", "Menu"), ("b", "x"), ("b", "y")])
    two = wrappers.page_wrapper([("a", "Menu"), ("b", "z"), ("c", "extra")])
    assert wrappers.align(one, two) == [["a", "Menu", False, False], ["b", None, False, True], ["c", "extra", True, False]]


def made_up_documents(spark, n=600):
    """Texts of invented words in two languages; every fifth one is junk."""
    rng = random.Random(9)
    sounds = {"aa": ["tha", "ing", "the", "and", "ould"], "bb": ["ung", "sch", "der", "und", "icht"]}
    rows = []
    for i in range(n):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(sounds[lang], k=rng.randrange(1, 4))) for _ in range(60)]
        junk = i % 5 == 0
        rows.append((i, " ".join(w.upper() + "!!" if junk else w for w in words), lang, f"s{i % 7}", int(not junk)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good int")


def test_language_on_held_out_documents(spark, odd, empty):
    docs = made_up_documents(spark)
    model = language.train(docs.where("doc_id < 300"))
    wrong_label = docs.where("doc_id >= 300").withColumn("lang", F.lit("aa"))
    got = language.identify(wrong_label, model=model).collect()
    assert sum(r.language == ("aa" if r.doc_id % 2 else "bb") for r in got) >= 0.97 * len(got)
    assert language.identify(odd).count() == odd.count()
    assert language.keep_known_languages(odd, "lang", "source").where("text = '|||'").count() == 0
    assert language.identify(empty).count() == 0
    pages = spark.createDataFrame([(1, "http://x.de/a", '<html lang="bb-XX"><p>' + "undschicht der ung " * 9), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.language for r in language.identify_pages(pages, model).collect()} == {1: "bb", 2: None}


def test_every_declared_language_gets_a_model(spark):
    # Made-up languages, each with its own few letters.
    tags = [f"{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghijklmno"]
    text = lambda i, n: " ".join(chr(0x4E00 + 9 * i + k % 7) * 2 for k in range(n))
    rows = [(0, text(i, 40), tag, None) for i, tag in enumerate(tags)]
    rows += [(0, text(300, 3), "short", None), (0, text(301, 9000), "long", None)]
    rows += [(0, text(302, 40 + i), tag, None) for i, tag in enumerate(["xx", "xx-US", "XX_gb.UTF-8", " "])]
    rows += [(0, text(303, 40), "copied", None)] * 3000
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert model.languages == tuple(sorted([*tags, "short", "long", "xx", "copied"]))
    docs = spark.createDataFrame([(1, text(302, 30), "xx-AU", "h"), (2, text(224, 30), None, "h")], "doc_id long, text string, lang string, source string")
    assert {r.doc_id: r.language for r in language.identify(docs, model=model).collect()} == {1: "xx", 2: tags[224]}


def test_quality_on_held_out_documents(spark, odd, empty):
    docs = made_up_documents(spark)
    labels = docs.where("doc_id < 400").select("doc_id", F.col("good").alias("quality"))
    got = quality.score(docs, labels).join(docs.select("doc_id", "good"), "doc_id").where("doc_id >= 400")
    assert got.where("accepted = (good = 1)").count() >= 0.97 * got.count()
    assert quality.score(odd, labels).count() == odd.count()
    assert quality.keep_good(empty, labels).count() == 0


def test_repeated_words_are_told_from_prose_of_the_same_letters():
    # Made-up junk: the words of ordinary texts, each several times in a row.
    rng = random.Random(11)
    words = lambda n: ["".join(rng.choices(["tha", "ing", "the", "and", "ould"], k=rng.randrange(1, 4))) for _ in range(n)]
    texts = [" ".join(words(60)) if i % 2 else " ".join(w for w in words(12) for _ in range(5)) for i in range(600)]
    x, good = np.stack([quality.features(t) for t in texts]), np.arange(600) % 2
    weights = quality.fit(x[:400], good[:400].astype(float))
    assert ((x[400:] @ weights[:-1] + weights[-1] > 0) == good[400:]).mean() >= 0.97


def test_sparse_sections_shrink_towards_their_site(spark):
    rows = [("s", "big", 90.0, 100), ("s", "small", 0.0, 1)]
    table = spark.createDataFrame(rows, "site string, section string, good double, n long")
    got = {r.section: r.prior for r in quality._shrink(table, F.col("good"), F.col("n"), F.lit(0.8)).collect()}
    assert 0.8 < got["big"] < 0.91 and 0.3 < got["small"] < 0.8


def test_odd_markup_keeps_the_article():
    def text(html):
        return wrappers.main_text(wrappers.blocks(html), [])

    assert text('<article><svg class="i"/><p>Text</p></article>') == ["Text"]
    assert text('<article><div class="social-history">On society</div><section id="related-work">Others</section><div class="related-posts">Next</div></article>') == ["On society", "Others"]
    assert text('<article><div title="5" tall">Text</div><p title="a > b">More</p></article>') == ["Text", "More"]


def test_marked_paragraphs_cells_and_buttons_are_left_out():
    def text(html):
        return wrappers.main_text(wrappers.blocks(html), [])

    assert text('<article><p>One<p class="ad">Buy<p>Two <span class="ad">now <span>only</span> here</span> three<button>Send</button></article>') == ["One", "Two three"]
    assert text('<article><table><tr><td class="sidebar">Links<table><tr><td>More</table>end<td>Cell</table></article>') == ["Cell"]
    assert text('<article><h2 class="section-header">Part</h2><code><span class="hljs-comment"># note</span></code></article>') == ["Part", "# note"]
    assert text('<html class="sidebar"><table><tr><td class="sidebar"><article>Story</article></table>') == ["Story"]
    assert text('<div><span class="ad">Never closed</div><p>Story</p>') == ["Story"]


def test_page_text_comes_from_the_slots_of_the_wrapper(spark):
    # A made-up site without article elements: one story reads like the site's own heading.
    page = "<div>Daily</div><ul><li>Home<li>News</ul><section><h1>{0}</h1></section><dl><dd>{1}</dl><ul><li>Imprint</ul>"
    stories = [("Daily", "First"), ("Rain", "Second"), ("Sun", "Third"), ("Home", "Fourth")]
    rows = [(i, f"http://site.example/{i}", page.format(*story)) for i, story in enumerate(stories)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 4):
        got = {r.page_id: r.text for r in wrappers.extract_text(pages.repartition(parts)).collect()}
        assert got == {i: "\n".join(story) for i, story in enumerate(stories)}


def test_short_items_are_found_as_whole_words_only(spark):
    docs = spark.createDataFrame([(1, "It was yesterday"), (2, "Oh yes, it was"), (3, "YES"), (4, "eyes")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes")], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_passages(docs, items).collect()} == {2, 3}
