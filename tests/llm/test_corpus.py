"""Jobs on text corpora against brute force, a second implementation or held-out labels, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tradelens.llm import (benchmark_search, bpe, ngram_join, page_text, passages, quality_classifier, quality_rules,
                           shards, site_lines, url_filter, words)
from tradelens.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, n_chars long, text_key string, links int, places int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invented(seed: int, count: int) -> str:
    """Made-up sentences of random words."""
    draw = random.Random(seed)
    text = ["".join(draw.choices("aeinorst", k=draw.randint(2, 7))) for _ in range(count)]
    for i in range(0, count, 9):
        text[i] = text[i].capitalize()
        text[i - 1] += "."
    return " ".join(text)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, shared lines, nulls, blank and long texts, and columns whose names the jobs use inside."""
    rows = [(i, invented(i, 60 + i)) for i in range(12)]
    rows += [(20 + i, invented(3, 63)) for i in range(5)]
    rows += [(30 + i, invented(5, 65).replace(".", "!", i)) for i in range(1, 4)]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "two words"), (44, "two words"), (45, "x" * 30_000),
             (46, invented(46, 4000)), (None, invented(7, 67)), (None, None), (9, invented(9, 69))]
    data = [(i, t, f"site{k % 6}", len(t or ""), "clash", 7, None) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_word_fingerprints_agree_with_a_plain_split(odd_docs):
    texts = [row.text for row in odd_docs.collect()]
    found = words.word_codes(pa.array(texts))
    assert np.diff(found.first).tolist() == [len(words_of(t)) for t in texts]
    spelled = [w for t in texts for w in words_of(t)]
    assert len(set(zip(spelled, found.values, strict=True))) == len(set(spelled)) == len(set(found.values))


def test_similar_documents_equal_brute_force(odd_docs):
    rows = odd_docs.collect()
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (words_of(r.text) for r in rows)]
    want = Counter()
    for i, (row, one) in enumerate(zip(rows, sets, strict=True)):
        links = sum(bool(one) and i != j and len(one & other) >= 0.8 * len(one | other) for j, other in enumerate(sets))
        want[row.doc_id, links] += 1
    found = ngram_join.similar_documents(odd_docs, block=4).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == want
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert all(classes[i] == 3 for i in range(20, 25))
    assert classes[31] == 5 and classes[44] == 43 and classes[41] == 41


def test_one_document_of_each_class_stays(odd_docs):
    kept = ngram_join.one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {None, *range(12), 40, 41, 42, 43, 45, 46}


def test_a_text_that_shares_the_id_of_a_copy_stays(spark):
    # Made up: id 2 stands for a copy of the first text and for a text of its own.
    own = invented(2, 70)
    docs = spark.createDataFrame([(1, invented(1, 70)), (2, invented(1, 70)), (2, own)], "doc_id long, text string")
    assert sorted(tuple(r) for r in ngram_join.one_per_class(docs).collect()) == [(1, invented(1, 70)), (2, own)]


def test_components_join_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (7, 7), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_items_are_found_in_long_documents(spark, odd_docs):
    item, other = invented(900, 40), invented(901, 30)
    hidden = odd_docs.withColumn("text", F.when(F.col("doc_id") == 46, F.concat(
        F.substring("text", 1, 9001), F.lit(f" {item.upper()} "), F.substring("text", 9001, 90_000))).otherwise(F.col("text")))
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "two words"), (1, item)],
                                  "item_id int, text string")
    found = benchmark_search.find_items(hidden, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(46, 1), (43, 5), (44, 5)}
    kept = benchmark_search.without_items(hidden, items)
    assert kept.count() == odd_docs.count() - 3 and kept.columns == odd_docs.columns
    assert benchmark_search.find_items(hidden, items.limit(0)).count() == 0


def test_tokens_equal_the_tokenizers_library():
    path = bpe.vocabulary_file()
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = bpe.WordTokenizer(file.read())
    draw = random.Random(5)
    texts = ["", " \n", "don't we'LL 12", "a<|endoftext|>B <|endoftext|", "ΑΣ ΟΔΟΣ", "é é ñ 漢字 🙂🙂",
             "aaa" * 40 + " " + "-" * 500, *["".join(draw.choices("aabeinthrs'l!. é", k=30)) for _ in range(500)]]
    for text, ids in zip(texts, own.encode([t.encode() for t in texts]), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_encoded_table_decodes_alike(odd_docs):
    path = bpe.vocabulary_file()
    encoded = bpe.encode_texts(odd_docs, path, decoded=True)
    assert Counter(encoded.collect()) == Counter(bpe.decode_ids(encoded, path).collect())
    assert {len(r.ids) for r in encoded.where("doc_id in (40, 41, 42)").collect()} == {0}


def test_rules_measure_texts(spark):
    texts = {1: None, 2: "", 3: "a b c d e x a b c d e\nab|c\n\nab|c\n  ", 4: invented(1, 80), 5: "go " * 40}
    found = {r.doc_id: r for r in quality_rules.judge_documents(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).select(
        "doc.doc_id", "measures.*", "base_failed", "kept").collect()}
    row = found[3]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 19, 2, 1, 10)
    assert found[5].n_repeat_words == 40 and found[5].base_failed
    assert found[4].kept and not any(found[i].kept for i in (1, 2, 3, 5))


def test_rules_drop_junk_and_keep_clean_texts(spark):
    clean = [(i, invented(i, 100)) for i in range(80)]
    junk = [(100 + i, " ".join(f"{w}%%%" for w in invented(i, 90).split())) for i in range(10)]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    assert {r.doc_id for r in quality_rules.good_documents(docs).collect()} == set(range(80))
    assert quality_rules.good_documents(docs.limit(0)).count() == 0


def test_accuracies_are_recovered_from_votes():
    # Votes drawn here: nine in ten texts are good, the others have one of two defects.
    draw = np.random.default_rng(4)
    observed = ("a", "a", "a", "b", "b", "b", "")
    truth = draw.choice(3, 40_000, p=[0.9, 0.06, 0.04])
    good = [[0.05, 0.9, 0.05], [0.02, 0.78, 0.2], [0.1, 0.9, 0.0], [0.03, 0.9, 0.07], [0.1, 0.8, 0.1], [0.01, 0.9, 0.09],
            [0.2, 0.7, 0.1]]
    bad = [[0.9, 0.05, 0.05], [0.7, 0.1, 0.2], [0.8, 0.2, 0.0], [0.95, 0.02, 0.03], [0.6, 0.3, 0.1], [0.8, 0.1, 0.1]]
    chances = [good, bad[:3] + good[3:], good[:3] + bad[3:] + good[6:]]
    cast = np.stack([[draw.choice(3, p=chances[c][r]) for c in truth] for r in range(7)], axis=1)
    sizes, shares = quality_rules.fit_votes(Counter(map(tuple, cast.tolist())), observed)
    assert np.allclose(sizes, [0.9, 0.06, 0.04], atol=0.01)
    assert np.allclose(shares, chances, atol=0.06)


def test_a_single_bad_vote_is_outvoted(spark):
    names = " ".join(f"{a}{b}{c}" for a in "ABCD" for b in "aeo" for c in "nrt")  # short names, so many capitals
    docs = [(i, invented(i, 100)) for i in range(60)] + [(100 + i, invented(i, 90).upper().replace(" ", "!! ")) for i in range(9)]
    docs = spark.createDataFrame([*docs, (200, names)], "doc_id long, text string")
    cast = [v.alias(str(i)) for i, v in enumerate(quality_rules.votes(F.col("measures")))]
    judged = {r.doc_id: r for r in quality_rules.judge_documents(docs).select("doc.doc_id", "kept", F.array(*cast).alias("cast")).collect()}
    assert judged[200].cast.count(0) == 1 and judged[200].kept
    assert {i for i, r in judged.items() if r.kept} == {*range(60), 200}


def test_classifier_on_held_out_texts():
    def texts(start):
        good = [invented(start + i, 60) for i in range(60)]
        return good + [" ".join(f"{w}###" for w in text.split()) for text in good]

    labels = np.repeat([1.0, 0.0], 60)
    order = np.random.default_rng(1).permutation(120)
    weights = quality_classifier.train(pa.array([texts(0)[i] for i in order]), labels[order])
    assert (((quality_classifier.scores(pa.array(texts(500)), weights) >= 0.5) == labels).mean()) > 0.95


def test_scores_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 1), (2, None), (999, 1)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(odd_docs, quality_classifier.fit_quality(odd_docs, labels)).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert not quality_classifier.fit_quality(odd_docs, labels.limit(0)).any()


def test_repeated_passages_go_but_once(spark):
    passage = invented(70, 63)
    own = {i: invented(200 + i, 45) for i in range(4)}
    rows = [(i, f"{own[i]}\n{passage}\n{own[i][::-1]}") for i in range(3)] + [(3, own[3]), (4, None), (5, ""), (3, own[3])]
    found = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = defaultdict(set)
    for row in found:
        texts[row.doc_id].add(row.text)
    assert texts[0] == {rows[0][1]} and texts[3] == {own[3]} and texts[4] == {None} and texts[5] == {""}
    assert texts[1] == {f"{own[1]}\n{own[1][::-1]}"} and texts[2] == {f"{own[2]}\n{own[2][::-1]}"}
    assert len(found) == len(rows)


def test_passages_go_from_within_long_sentences(spark):
    """A passage without a full stop goes but for a few words at its ends, wherever it starts."""
    passage = invented(71, 60).replace(".", "").lower()
    rows = [(1, passage), (2, passage), (3, f"{invented(72, 31)} so {passage} and {invented(73, 40)}")]
    found = {r.doc_id: r.text for r in passages.without_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == passage
    left = set(words_of(found[3]))
    assert not left & set(words_of(passage)[15:-15]) - set(words_of(rows[2][1].replace(passage, "")))
    assert found[3].startswith(invented(72, 31)[:60]) and found[3].endswith(invented(73, 40)[-60:])


def test_ends_of_passages_and_short_texts_go(spark):
    """Short last sentences go with their passage, and so does a copy of a text with few words."""
    passage = invented(74, 45) + " It ends. So it does."
    rows = [(1, f"{passage}\n{invented(75, 40)}"), (2, f"{invented(76, 40)}\n{passage}"), (3, passage),
            (4, "Two words."), (5, "Two words."), (None, "Two words."), (None, "Only here."), (None, "Only here.")]
    found = Counter((r.doc_id, r.text) for r in passages.without_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == Counter([rows[0], (2, invented(76, 40) + "\n"), (3, ""), rows[3], (5, ""), (None, ""), *rows[6:]])


def test_site_lines_go_from_every_text_but_copying_makes_none(spark):
    rows = [(i, f"{invented(i, 40)}\n Read our terms. \n{invented(50 + i, 30)}", f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, invented(999, 50), f"site{i}") for i in range(12)]
    rows += [(120 + i, f"{invented(998, 90)} {i}\n{invented(997, 30)}", f"site{i}") for i in range(12)]
    rows += [(200, None, "site1"), (202, "\n\n", "site2")]
    mostly = [(201, "Read our terms.", None), (203, "Read our terms.\nHello", "site3"), (204, "Read our terms.\nHello", "site4")]
    docs = spark.createDataFrame(rows + mostly, "doc_id long, text string, source string").withColumn("places", F.lit(3))
    found = {r.doc_id: r for r in site_lines.without_site_lines(docs).collect()}
    assert all(found[i].text == rows[i][1].replace(" Read our terms. \n", "") and found[i].n_removed == 1 for i in range(24))
    assert all(found[r[0]].text == r[1] for r in rows[24:])
    assert [found[r[0]].text for r in mostly] == ["", "Hello", "Hello"]


def test_shards_are_even_and_hold_every_row(odd_docs):
    placed = shards.shuffled_shards(odd_docs, 5, bucket_bytes=20_000).collect()
    assert Counter(r.doc for r in placed) == Counter(odd_docs.collect())
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shards.shuffled_shards(odd_docs.limit(0), 5).count() == 0


def test_urls_by_rule_and_list(spark):
    urls = ["http://A.Example.net/en/1?x", "http://example.net/fr", "http://b.org/fr/2", "https://www.bad.com/p/?utm_source=a",
            "http://bad.com/p#top", "http://bad.com/q", "no scheme", None, "http://notexample.net", "://", "http://badexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("key", F.lit("clash"))
    listed = spark.createDataFrame([("https://bad.com/p/",), ("https://bad.com/p/",), (None,), ("x",)], "url string")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow", "example.com/de/": "block"}
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, listed).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/fr", "net/", "block"),
        2: ("b.org", "/fr/2", "org/fr/", "allow"), 3: ("www.bad.com", "/p/", None, "block"), 4: ("bad.com", "/p", None, "block"),
        5: ("bad.com", "/q", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("notexample.net", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("badexample.com", "/de/", None, "allow")}


@pytest.mark.parametrize("blocks", [1, 1 << 19])
def test_url_list_equals_a_plain_lookup(spark, monkeypatch, blocks):
    monkeypatch.setattr(url_filter, "BLOCKS", blocks)  # with a single block the filter lets nearly all pages through
    draw = random.Random(9)
    sites = [f"site{i}.com/{j}" for i in range(60) for j in range(20)]
    listed = set(draw.sample(sites, 300))

    def written(site):
        """The URL of a page as someone might write it."""
        return draw.choice(["http://", "https://", "HTTP://www.", "https://www."]) + site + draw.choice(["", "/", "#top", "?utm_source=x", "/?ref=y#z"])

    pages = spark.createDataFrame([(i, written(site)) for i, site in enumerate(sites)], "page_id long, url string")
    table = spark.createDataFrame([(written(site),) for site in listed for _ in range(2)], "url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, {}, table).collect()}
    assert found == {i: "block" if site in listed else "allow" for i, site in enumerate(sites)}


def test_main_text_of_pages(spark):
    page = ("<html><body><nav><a>Menu {0}</a></nav><div class=x>Same on all pages</div><div id=story><h1>T{0} &amp; co</h1>"
            "<p>One <b>word</b>{0}<br>two<p>Next\n line</div><div class='ad box'>Buy {0}</div><script>var p='<p>';</script></body>")
    pages = [(i, "http://h.com/1", page.format(i)) for i in range(8)]
    pages += [(20, None, None), (21, "http://h.com/2", ""), (22, "http://i.com", "<p>a &lt; b<article>Only this<p>and &eacute;"),
              (23, "http://h.com/3", "cut <p>off <a href='")]
    found = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"T{i} & co\nOne word{i} two\nNext line" for i in range(8))
    assert [found[i] for i in (20, 21, 22, 23)] == ["", "", "Only this\nand é", "cut\noff"]


def test_copies_of_a_page_make_no_template(spark):
    page = "<body><h1>{0}</h1><div class=x>{1}</div><p>{0} it is</p></body>"
    rows = [(i, "http://h.com/1", page.format("Copied", "Same")) for i in range(20)]
    rows += [(20 + i, "http://h.com/2", page.format(f"Own {i}", "Same" if i else "Differs")) for i in range(5)]
    found = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == "Copied\nCopied it is" for i in range(20))
    assert found[20] == "Own 0\nDiffers\nOwn 0 it is"
    assert all(found[20 + i] == f"Own {i}\nOwn {i} it is" for i in range(1, 5))


def test_deeply_nested_elements_close_only_themselves():
    deep = "<div>" * 150 + "<nav>Menu</nav>Deep" + "</div>" * 150
    _, blocks = page_text.page_blocks(f"<div><article><p>First</p>{deep}<p>Last</p></article></div>Outside")
    assert [text for _, text, skip in blocks if not skip] == ["First", "Deep", "Last"]


#: Made-up pages around an article of two paragraphs, as common site builders write them.
ARTICLE = "<p>The first paragraph.</p><p>And the second one.</p>"
PAGES = {
    "<div style='overflow:hidden' aria-hidden='false'>{}</div>": "",
    "<div data-id='search' data-role=menu>{}</div>": "",
    "<body class='post has-sidebar'><article>{}</article><div class='left-sidebar'>Other posts</div></body>": "",
    "<form id=form1 method=post><div class=menu>Home</div><div id=content>{}</div><input name=q></form>": "",
    "<form><nav>Home</nav><main>{}</main><div class='comment-list'><p>I like this very much, thank you all.</div></form>": "",
    "<article><p class='market-share'>Shares rose.</p>{}</article>": "Shares rose.\n",
    "<div class='widget'><h1>Title</h1>{}</div><div id=comments>" + "A long comment. " * 30 + "</div>": "Title\n",
    "<div class='page-header'><h1>Title</h1></div>{}<div class='main-nav'>Home</div><div class=ad-slot>Buy!</div>": "Title\n",
    "<nav>Home</nav>{}<div hidden>Secret</div><div style='display: none'>More</div><footer>Imprint</footer>": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_common_pages_keep_their_article(page):
    _, blocks = page_text.page_blocks(page.format(ARTICLE))
    assert "\n".join(text for _, text, skip in blocks if not skip) == PAGES[page] + "The first paragraph.\nAnd the second one."


def test_slots_are_judged_over_the_pages_of_a_host(spark):
    # Made up: a teaser that only some pages name as such, a constant notice, and articles of different length.
    page = "<div class=top><form><b>{1}</b></form></div><div class=text><p>{0}</p></div><div>Read our rules</div>"
    rows = [(i, f"http://h.com/{i}", page.format(f"Story {i} " * (1 if i == 7 else 20), f"Search the archive of {i}")) for i in range(8)]
    found = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # On its own the short page would keep its search form, which holds most of its text.
    assert found == {i: " ".join([f"Story {i}"] * (1 if i == 7 else 20)) for i in range(8)}
    assert [skip for _, _, skip in page_text.page_blocks(rows[7][2])[1]] == [False, False, False]


def test_pipeline_ends_with_tokens_of_clean_documents(spark, scratch):
    docs = [(i, invented(i, 120), "en", f"s{i % 3}", 0) for i in range(30)] + [(50, invented(4, 120), "en", "s1", 0), (51, "x", "en", "s1", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(invented(6, 120).split()[30:60]))], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(range(30)) - {6}
