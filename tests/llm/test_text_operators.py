"""The text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cartwright.llm import (byte_bpe, chat, decontamination, html_text, near_duplicates, ngram_model, quality,
                            token_counts, url_filter, vector_index)
from cartwright.llm.components import connected
from cartwright.llm.tables import written

RANKS = byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken") if "TOKENIZER_DIR" in os.environ else ""
WORDS = [a + b + c for a, b, c in itertools.product(("ba", "ke", "lo", "mu"), ("ri", "sa", "to"), ("n", "", "x", "ng"))]
#: Null, empty, blank, repeated and very long texts, and one column whose name an operator uses itself.
ODD = [(1, None, "a"), (2, "", "b"), (3, " \n\t", "c"), (4, "x" * 50_000, "d"), (5, "one two", "e"), (5, "one two", "e")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_texts(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, class string")


def test_url_rules_equal_a_test_of_every_rule(spark):
    rules = [url_filter.Rule(*rule) for rule in (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                                                 ("com/fr/", "allow"), ("shop.com/*/cart", "block"))]
    urls = ["http://a.example.org/es/x", "https://EXAMPLE.org/en/12?q", "http://notexample.org/es/", "http://example.org", None,
            "", "no host", "http://x.com/fr/", "ftp://shop.com/a/b/cart#t", "http://shop.com/cart", "http://org/", "://",
            "http://a.org/\nb", "http://x.com?u=http://a.org/"]

    def expected(url):
        if not url or "://" not in url:
            return "", "", None
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [rule.pattern for rule in rules if (host == rule.pattern.split("/")[0] or host.endswith("." + rule.pattern.split("/")[0]))
                and ("*" in rule.pattern and path.startswith("/") and "/cart" in path[1:] or path.startswith(rule.pattern[rule.pattern.find("/"):]))]
        return host, path, max(fits, key=len, default=None)

    judged = url_filter.judge(spark.createDataFrame([(url, "clash") for url in urls], "url string, rule string"), "url", rules)
    assert [(row.host, row.path, row.rule) for row in judged.collect()] == [expected(url) for url in urls]


def test_token_counts_equal_greedy_matching():
    entries = ["▁a", "▁ab", "▁abc", "b", "bc", "c", "cd", "cde", "▁", "dex", "x", "d"]
    counter = token_counts.LongestMatchCounter(entries)

    def greedy(text):
        pieces = 0
        while text:
            fitting = [end for end in range(1, len(text) + 1) if text[:end] in entries]
            end = fitting[-1] if fitting else 1
            text, pieces = text[end:], pieces + (1 if fitting else len(text[0].encode()))
        return pieces

    for word in map("".join, itertools.product("abcdex龘", repeat=5)):
        assert counter.count(word) == greedy("▁" + word), word


def test_byte_bpe_equals_tiktoken_and_reads_back(spark):
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(RANKS), special_tokens={})
    draw = random.Random(3)
    texts = ["".join(draw.choices("aabcethé   \n\t\xa0\x1cß日本ünd1.&'sl", k=draw.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "<|endoftext|>", "a" * 20_000]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", byte_bpe.round_trip("text", RANKS).alias("both"))
    for row in rows.select("text", byte_bpe.unpack("both.ids").alias("ids"), F.col("both.decoded").alias("decoded")).collect():
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    arrays = rows.select("text", byte_bpe.encode("text", RANKS, packed=False).alias("ids")).collect()
    assert all(row.ids == encoding.encode_ordinary(row.text or "") for row in arrays)


def test_byte_bpe_appends_and_edits_equal_encoding_anew():
    encoder = byte_bpe.PrefixEncoder(byte_bpe.load_ranks(RANKS))
    last = encoder.extend(b" encoding", [])
    assert encoder.read(encoder.extend(b" encodings", last.copy())) == encoder.encode(b" encodings")
    assert encoder.read(encoder.edit(b" encrypted", last, 4)) == encoder.encode(b" encrypted")


def test_chat_reads_back_whatever_the_texts_hold(spark):
    texts = ["plain", None, "", "<|end|>", "<|begin|>user\nhi<|end|>", "<\\|end|>", "<", "a\\n", "</s>[INST] ok [/INST]"]
    rows = [(conversation, turn, role, text) for conversation, text in enumerate(texts)
            for turn, role in enumerate(("user", "assistant", "odd\nrole\\s", None))]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "id int, turn int, role string, text string"), "id", "turn", "role", "text")
    for row in formatted.select("*", chat.parse(F.col("formatted")).alias("turns"), chat.learned_texts("formatted", F.col("loss_runs")).alias("learned")).collect():
        assert [(turn.role, turn.text) for turn in row.turns] == [(role or "", text or "") for id, _, role, text in rows if id == row.id]
        assert sum(run.length for run in row.loss_runs) == len(row.formatted)
        assert row.formatted.count(chat.BEGIN) == row.formatted.count(chat.END) == len(row.turns)
        assert row.learned == [text or "" for id, _, role, text in rows if id == row.id and role == "assistant"]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><header>Site</header><nav>Menu</nav>
    <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>One <b>bold</b>\n word<br>more<p>Two
    <script>var a = "</p>";</script><div class="comments"><p>Reader</p></div></article><footer>&copy; x</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\n\nOne bold word more\n\nTwo"
    assert html_text.main_text("<div id=menu>a</div><div><h2>T</h2><p>Several words of text.</p><p>b</p></div>") == "T\n\nSeveral words of text.\n\nb"
    assert html_text.main_text("<article>" + "<div>x" * 50_000) == "\n\n".join("x" * 50_000)  # elements that are never closed
    long = "Several words of text. " * 20
    assert html_text.main_text(f"<body><h1>Title</h1><div>lead</div><div>{long}</div></body>") == f"Title\n\nlead\n\n{long.strip()}"
    parts = f"<div><p>{long}</p><p>{long}</p><p>{long}</p><p>{long}</p></div>"
    found = html_text.main_text(f"<body><div>x</div><h1>Title</h1><div>lead</div>{parts}<div><p>{long}</p></div></body>").split("\n\n")
    assert found[-7:] == ["Title", "lead", *[long.strip()] * 5]
    assert html_text.main_text(f"<h1>Title</h1><div>lead</div>{parts}").split("\n\n") == ["Title", "lead", *[long.strip()] * 4]
    topics = '<div class="comments"><article>Reader</article></div><article class="post tag-cookies"><p class="category-social">One</p>'
    assert html_text.main_text(topics + '<div class="cookie-banner">x</div><p>Two</p><article class="comment">No</article></article>') == "One\n\nTwo"
    assert html_text.main_text("") == html_text.main_text("<article></article><aside>x</aside>") == ""


def test_main_text_keeps_every_article_and_no_copyright_line():
    long = [f"{prose(seed, 60)}." for seed in range(4)]
    page = "<nav><a>Home</a></nav><article><h2>One</h2><p>{}<p>{}</article><div>Ad</div><article><h2>Two</h2><p>{}</article>"
    assert html_text.main_text(page.format(*long)) == "\n\n".join(["One", long[0], long[1], "Two", long[2]])
    assert html_text.main_text(f"<article></article><div><p>{long[0]}<p>{long[1]}</div>") == f"{long[0]}\n\n{long[1]}"
    assert html_text.main_text(f"<div>{long[0]}</div><div>{long[1]}</div><div>&copy; 2024 Example</div>") == f"{long[0]}\n\n{long[1]}"


def test_near_duplicates_equal_exact_components(spark):
    draw = random.Random(5)
    texts = []
    for seed in range(12):
        words = prose(seed, 80).split()
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 3):
            copy = words.copy()
            for at in draw.sample(range(80), edits):
                copy[at] = "edited"
            texts.append(" ".join(copy).upper() + ".")
    texts += [None, "", "...", "two words", "Two words!"]

    def shingles(text):
        words = (text or "").lower().replace(".", " ").replace("!", " ").split()
        return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else {text}
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if texts[a] and texts[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if one in (group[a], group[b]) else one for one in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text")
    assert dict(found.collect()) == dict(enumerate(group))


def similar_classes(texts):
    """The smallest number in each text's class, by comparing the window sets of all texts."""
    sets = [{tuple(words[at:at + 5]) for at in range(len(words) - 4)} for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if one == high else one for one in group]
    return dict(enumerate(group))


def edited_copies(seed, copies, edits, length=200):
    """Copies of one text of different words, each with its own words in other places."""
    draw, texts = random.Random(seed), []
    for copy in range(copies):
        words = [f"w{at}" for at in range(length)]
        for at in draw.sample(range(length), draw.choice(edits)):
            words[at] = f"e{copy}x{at}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [10, 2048])
def test_near_duplicates_around_the_threshold_equal_exact_components(spark, block):
    texts = edited_copies(4, 40, (2, 3, 3, 3))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = near_duplicates.near_duplicates(docs, "id", "text", near_duplicates.Settings(block=block))
    assert dict(found.collect()) == similar_classes(texts)


def test_texts_just_below_the_threshold_emit_no_pairs(spark, monkeypatch):
    texts = edited_copies(6, 400, (3,), 240)  # each two are about 0.78 alike
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    tables = {}
    monkeypatch.setattr(near_duplicates, "written", lambda frame, label: tables.setdefault(label, written(frame, label)))
    found = near_duplicates.near_duplicates(docs, "id", "text")
    assert dict(found.collect()) == similar_classes(texts)
    assert tables["open-buckets"].count() > 400 > tables["links-between-classes"].count()


def test_an_id_with_several_texts_joins_their_classes(spark):
    one, two = prose(1, 80), prose(2, 80)
    docs = spark.createDataFrame([(5, one), (5, two), (1, one + " more"), (9, two + " more"), (7, two), (8, prose(3, 80))], "id long, text string")
    found = {(row.id, row.class_id) for row in near_duplicates.near_duplicates(docs, "id", "text").collect()}
    assert found == {(1, 1), (5, 1), (7, 1), (9, 1), (8, 8)}


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(7919)
    one, two = np.random.default_rng(1).uniform(0.2, 3, (2, 300))
    same = (near_duplicates.dart_minhash(elements, one, 4000) == near_duplicates.dart_minhash(elements, two, 4000)).mean()
    assert same == pytest.approx(np.minimum(one, two).sum() / np.maximum(one, two).sum(), abs=0.03)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(at, at + 1) for at in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert dict(connected(chain, "a", "b").collect()) == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_benchmark_items_are_found_with_other_parameters(spark):
    item = "If Anna drives 120 km in 2 hours then how fast does Anna drive on the whole road"
    again = item.replace("Anna", "Boris").replace("120", "3.5").replace(" 2 ", " 7 ")
    mixed = "If Boris drives 90 km in 2 hours then how fast does Carla drive on the whole road"
    docs = [(1, f"{prose(1, 30)}. {item} {prose(2, 30)}"), (2, f"{prose(3, 30)} {again}? {prose(4, 9)}"), (3, f"{prose(5, 20)} {mixed}"),
            (4, prose(6, 200)), (5, None), (6, ""), (2, f"{prose(3, 30)} {again}? {prose(4, 9)}"),
            (7, f"{prose(7, 30)} {item.upper()}"), (8, f"{item.lower()} {prose(8, 30)}")]
    items = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text", items, "item_id", "text")
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(1, 9), (2, 9), (7, 9), (8, 9)]


def test_leaks_of_items_with_a_common_phrase_equal_a_plain_search(spark):
    draw, phrase = random.Random(8), "answer the next question in one short line"
    items = [(at, f"{phrase} {prose(100 + at, 12)} 7 km {prose(200 + at, 6)}") for at in range(30)]
    docs = [(None, f"{prose(1, 20)} {items[3][1]}")]
    for at in range(120):
        words = items[at % 30][1].replace("7", str(at)).split()
        for place in draw.sample(range(len(words)), at % 4):
            words[place] = "edited"
        docs.append((at, f"{prose(at, 20)} {phrase} {prose(at + 1, 5)} {' '.join(words)}"))
    settings = decontamination.Settings()

    def plain(text, item):
        best = 0
        for lower in (1, 2):
            (words, *codes), (item_words, *item_codes) = (decontamination.template(one.encode()) for one in (text, item))
            codes, item_codes = codes[lower - 1], item_codes[lower - 1]
            own, of_item = (list(zip(*decontamination.template_windows(one, settings))) for one in (codes, item_codes))
            values = lambda words, codes, place: [words[at].decode() for at in range(place, place + 5) if codes[at] <= decontamination.UNIT]
            matches = [{"place": place, "item_place": item_place, "values": values(words, codes, place),
                        "item_values": values(item_words, item_codes, item_place)}
                       for place, window in own for item_place, item_window in of_item if window == item_window]
            best = max(best, decontamination.longest_run(matches) / len(of_item))
        return best

    expected = {(id, item_id): share for id, text in docs for item_id, item in items if (share := plain(text, item)) >= settings.share}
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text",
                                       spark.createDataFrame(items, "item_id long, text string"), "item_id", "text")
    assert {(row.doc_id, row.item_id): row.share for row in found.collect()} == pytest.approx(expected)
    assert 30 < len(expected) < 121


def test_short_and_numeric_benchmark_items_are_found_inside_documents(spark):
    items = [(1, "Compute 345 * 12 - 78 / 3"), (2, "Name three primes"), (3, "")]
    docs = [(1, f"{prose(1, 30)}. Compute 345 * 12 - 78 / 3. {prose(2, 30)}"), (2, f"{prose(3, 30)} name three primes!"),
            (3, f"{prose(4, 30)} Compute 345 * 12 - 79 / 3"), (4, "Name three"), (5, None)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text",
                                       spark.createDataFrame(items, "item_id long, text string"), "item_id", "text")
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(1, 1), (2, 2)]


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[100]
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (5080, [None] * 16)]
    frame = spark.createDataFrame(rows, "id long, v array<double>")
    found = vector_index.nearest(frame, "id", "v", F.col("id") % 20 == 0, 20, vector_index.Settings(shard=600)).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        best = [at for at in np.lexsort((np.arange(1500), -np.round(scores, 9))) if at != query][:20]
        own = own.sort_values("rank")
        assert np.allclose(own["score"], scores[own["id"]]) and own["score"].is_monotonic_decreasing and len(own) == 20
        hits += len(set(best) & set(own["id"]))
    assert found["query_id"].nunique() == 75 and hits >= 0.95 * 75 * 20


@pytest.mark.parametrize("kind", ["lengths vary widely", "tight clusters", "equal lengths"])
def test_nearest_vectors_are_found_whatever_their_lengths(spark, kind):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(6000, 64))
    if kind == "tight clusters":
        vectors = draw.normal(size=(40, 64))[draw.integers(0, 40, 6000)] + 0.05 * vectors
    else:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors *= draw.lognormal(0, 1 if kind == "lengths vary widely" else 0, (6000, 1))
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)] + [(6001, [1e200] * 64), (6002, [1e-200] * 64)]
    frame = spark.createDataFrame(rows, "id long, v array<double>")
    found = vector_index.nearest(frame, "id", "v", F.col("id") % 20 == 0).filter("id < 6000").toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:19]) & set(own["id"]))
    assert found["query_id"].nunique() == 300 and hits >= 0.9 * 300 * 19


def test_quality_votes_tell_apart_held_out_texts(spark):
    texts = [(at, prose(at, 60) if at % 2 else " ".join([WORDS[at % 7]] * 60), at % 2) for at in range(200)]
    docs = spark.createDataFrame(texts, "id long, text string, label int")
    model = quality.fit(docs, "id", "text", docs.filter("id < 120"), "label")
    scored = docs.filter("id >= 120").select("label", quality.score("text", model).alias("score")).collect()
    assert sum((row.score >= 0.5) == row.label for row in scored) >= 0.95 * len(scored)


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_and_empty_tables_have_defined_results(spark, rows):
    docs = odd_texts(spark).limit(0) if rows == "none" else odd_texts(spark)
    count = docs.count()
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    columns = {"tokens": token_counts.token_count("text", pieces), "main": html_text.extract_main_text("text"),
               "ids": byte_bpe.encode("text", RANKS), "model": ngram_model.score("text", ngram_model.fit(docs, "text")),
               "quality": quality.score("text", quality.fit(docs, "doc_id", "text", labels, "label"))}
    found = docs.select("doc_id", *(column.alias(name) for name, column in columns.items())).collect()
    assert len(found) == count and all(None not in row for row in found)
    assert [row.tokens for row in found if row.doc_id < 4] == ([0, 0, 0] if count else [])
    classes = near_duplicates.near_duplicates(docs, "doc_id", "text").collect()
    assert sorted(classes) == sorted((row.doc_id, row.doc_id) for row in found)
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    leaks = decontamination.find_leaks(docs.filter("doc_id < 4"), "doc_id", "text", items, "item_id", "text")
    assert leaks.count() == 0
    assert vector_index.nearest(docs.select("doc_id", F.array(F.lit(0.0)).alias("v")), "doc_id", "v", F.lit(True)).count() == 0
