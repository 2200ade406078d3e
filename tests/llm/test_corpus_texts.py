"""Corpus operators that work on one text at a time, against libraries and plain rules."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import bpe, brown_lm, chat_format, decontamination, language_id, quality, samples, url_filter
from starloom.llm.words import hash_words

ODD_TEXTS = [None, "", " \n\t", "a", "The  cat\nsat", "THE cat", "é" * 9, "x" * (3 << 20), "word " * 50_000, "\x00 \x1f", "the the the"]


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def frame(spark, texts, ids=None):
    return spark.createDataFrame(list(zip(ids or range(len(texts)), texts)), "doc_id long, text string")


def test_word_hashes_tell_words_apart():
    words = hash_words(pa.array(["skipped", *ODD_TEXTS])[1:])
    expected = [plain_words(t) for t in ODD_TEXTS]
    assert np.diff(words.first).tolist() == [len(w) for w in expected]
    names = {}
    for number, word in zip(words.hashes.tolist(), [w for ws in expected for w in ws]):
        assert names.setdefault(word, number) == number
    assert len(set(names.values())) == len(names)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def test_bpe_equals_the_tokenizers_library(vocabulary):
    draw, mine, theirs = random.Random(5), bpe.codec(vocabulary), Tokenizer.from_str(vocabulary)
    letters = " \n\t\r\x0b\x1c\x85\xa0 ab'sSZé世٣²Ⅷ́😀.-_\x00"
    texts = ["".join(draw.choices(letters, k=40)) for _ in range(3000)]
    texts += [t or "" for t in ODD_TEXTS] + ["<|endoftext|>a<|endoftext|> <|endoftext|>b", "it's  they'll\n\n x"]
    for text in texts:
        ids = mine.encode(text)
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert mine.decode(ids) == theirs.decode(expected, skip_special_tokens=False) == text


def test_bpe_columns_round_trip(spark, vocabulary):
    df = frame(spark, ODD_TEXTS).withColumn("token_ids", F.lit("clash"))
    rows = bpe.decode_ids(bpe.encode_texts(df, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert bpe.encode_texts(df.limit(0), vocabulary).count() == 0


def test_bpe_round_trip_in_one_pass_over_many_rows(spark, vocabulary):
    texts = [(i, None if i % 7 == 0 else f"row {i}  caf\u00e9 " * (i % 5), "old") for i in range(1300)]
    df = spark.createDataFrame(texts, "doc_id int, text string, decoded string").coalesce(1)
    both = bpe.encode_texts(df, vocabulary, decoded="decoded")
    assert both.columns == ["doc_id", "text", "token_ids", "decoded"]
    alone = {r.doc_id: r.token_ids for r in bpe.encode_texts(df, vocabulary).collect()}
    for row in both.collect():
        assert row.decoded == (row.text or "") and row.token_ids == alone[row.doc_id]


def test_url_rules_follow_the_longest(spark):
    rules = [url_filter.UrlRule(*r) for r in (("com/", "allow"), ("example.com/en/", "block"),
                                              ("www.example.com/en/", "allow"), ("shop.org/*/print", "block"))]
    urls = {"https://WWW.Example.com/en/1?q": "www.example.com/en/", "http://a.example.com/en/": "example.com/en/",
            "http://badexample.com/en/": "com/", "http://example.com": None, "http://example.com?x=/en/": None,
            "http://shop.org/a/b/print.html": "shop.org/*/print", "http://xshop.org/a/print": None, "no scheme": None,
            "": None, None: None, "http://example.com/e": "com/"}
    rows = [(i, u, "clash") for i, u in enumerate([*urls, *urls])]  # every URL twice
    df = spark.createDataFrame(rows, "page_id long, url string, rule string")
    out = url_filter.filter_urls(df, rules).collect()
    assert sorted((r.page_id, r.rule or "") for r in out) == sorted((i, urls[u] or "") for i, u, _ in rows)
    verdicts = {r.pattern: r.verdict for r in rules}
    assert all(r.verdict == verdicts.get(r.rule, "allow") for r in out)
    assert url_filter.filter_urls(df.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(df, [], default="block").collect()} == {"block"}


def test_page_verdicts_match_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sf01}/pages.parquet')")
    expected = con.execute(url_filter.PAGE_URL_VERDICTS_SQL).fetchall()
    got = [tuple(r) for r in url_filter.page_url_verdicts(spark, sf01).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_languages_of_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf01).join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_language_of_odd_texts(spark):
    # Made-up sentences of two languages.
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)] * 5)],
        "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    found = language_id.identify_language(frame(spark, [*ODD_TEXTS, "die katze und", "123 !", "世界"]), model).collect()
    by_id = {r.doc_id: (r.lang_pred, r.lang_score) for r in found}
    assert [by_id[i][0] for i in (0, 1, 2, 9, 12)] == ["und"] * 5
    assert by_id[11][0] == "de" and by_id[4][0] == "en" and by_id[13][0] in ("de", "en")
    assert all(0 <= score <= 1 for _, score in by_id.values())
    nothing = language_id.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations(monkeypatch):
    pieces = [b"a", b"b", b"ab", b"ba", b"abaabab", b" ", b" a", b" abb", "世".encode(), "世界".encode(), *(bytes([c]) for c in "世界".encode())]
    table = language_id.Pieces(pieces)
    draw, shares = np.random.default_rng(1), {}
    for key in dict.fromkeys(p for p in pieces):
        at = table.find(np.frombuffer(key, np.uint8)[None])[0, 0, len(key) - 1]
        shares[key] = (at, draw.uniform(0.05, 0.3))
    logs = np.full((len(table) + 1, 1), -np.inf)
    for at, share in shares.values():
        logs[at] = np.log(share)

    def total(word):  # the log of the sum over all ways to cut the word
        word, sums = b" " + word.lower().encode(), [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[end - k] * shares[word[end - k:end]][1] for k in range(1, min(end, 7) + 1) if word[end - k:end] in shares))
        return np.log(sums[-1])

    words = ["a", "ABBA", "b", "世界世", "".join(draw.choice(["a", "b"], 45)), "世界ab" * 12, "".join(draw.choice(["a", "b"], 300))]
    expected = [total(w) for w in words]
    for stretch, early in ((1024, 256), (64, 48)):  # the second cuts the longer words
        monkeypatch.setattr(language_id, "_STRETCH", stretch)
        monkeypatch.setattr(language_id, "_EARLY", early)
        scores = language_id.LanguageModel(["x"], table, logs).word_scores(hash_words(pa.array([" ".join(words)])))[:, 0]
        assert np.allclose(scores, expected, rtol=1e-6)


def test_quality_of_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, sf01).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 80 and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_texts(spark):
    docs = frame(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(4, 1), (10, 0), (99, 1), (5, None)], "doc_id long, quality int")
    for marks in (labels, labels.limit(0)):
        rows = quality.score_quality(docs, quality.train_quality_model(docs, marks)).collect()
        assert len(rows) == len(ODD_TEXTS) and all(0 <= r.quality_score <= 1 for r in rows)


def test_words_of_all_documents_have_vectors(spark):
    docs = frame(spark, ["good words", "bad words", *["red apple pie", "green apple pie"] * 100, "seldom seen"]).repartition(3)
    vectors = quality.learn_vectors(docs)
    red, green, apple, pie, seldom, seen = quality._places(hash_words(pa.array(["red green apple pie seldom seen"])))[0]
    index = np.zeros((len(vectors), quality.SIZE))
    dimension, sign = quality.index_marks()
    for place, dimensions, signs in zip(range(len(index)), dimension, sign):
        for d, s in zip(dimensions, signs):
            index[place, d] += s
    for place, near in ((apple, (index[red] + index[green]) / 2 + index[pie]), (seldom, index[seen])):
        expected = index[place] + near
        assert vectors[place] == pytest.approx(expected / np.linalg.norm(expected), abs=1e-3)


def test_samples_are_bounded(spark):
    docs = frame(spark, ["x"] * 60)
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 50, "a").otherwise("b").alias("label"))
    sizes = samples.labelled_sample(docs, labels, 20)["label"].value_counts().to_dict()
    assert sizes == {"a": 20, "b": 10}
    clashing = docs.withColumns({"rank": F.lit(1), "share": F.lit("x"), "quality_score": F.lit("old"), "lang_pred": F.lit("old")})
    assert len(samples.labelled_sample(clashing, labels, 20)) == 30
    assert clashing.columns == quality.score_quality(clashing, quality.train_quality_model(clashing, labels.limit(0).select("doc_id", F.lit(1).alias("quality")))).columns


def test_class_model_counts_and_probabilities(spark):
    train = ["a b a c", "a b", None, "a b a b d", "A B"]
    test = ["a b", "", None, "z z a", "d"]
    model, rare = brown_lm.train_class_model(frame(spark, train))
    rows = {r.doc_id: r for r in brown_lm.score_texts(frame(spark, test), model, rare).collect()}
    tokens = [w for t in train for w in [*plain_words(t), "\n"]]
    assert model.tokens == len(tokens) and model.distinct == len(set(tokens))
    for i, text in enumerate(test):
        own = [*plain_words(text), "\n"]
        assert rows[i].n_tokens == len(own) and rows[i].n_known == sum(w in tokens for w in own)
        base = sum(np.log10((tokens.count(w) + 1) / (len(tokens) + len(set(tokens)) + 1)) for w in own)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0
    # After any word, the probabilities of all words and of an unknown one add up to 1.
    letters = [*sorted(set(tokens) - {"\n"}), "unknown"]
    prefix = {r.doc_id: r.score for r in brown_lm.score_texts(frame(spark, ["", "a"]), model, rare).collect()}
    end = model.transitions[model.class_of[model.table.symbols[model.table.places(hash_words(pa.array(letters)).hashes)]],
                            model.class_of[model.table.end]]
    firsts = {r.doc_id: r.score for r in brown_lm.score_texts(frame(spark, letters), model, rare).collect()}
    assert 10 ** prefix[0] + sum(10 ** (firsts[i] - end[i]) for i in range(len(letters))) == pytest.approx(1, abs=0.02)


def test_class_model_without_training_texts(spark):
    model, rare = brown_lm.train_class_model(frame(spark, ["x"]).limit(0))
    rows = brown_lm.score_texts(frame(spark, ["a b", None]), model, rare).collect()
    assert sorted((r.n_tokens, r.n_known, r.base_score) for r in rows) == [(1, 0, 0.0), (3, 0, 0.0)]


def test_class_model_beats_unigrams_on_held_out_documents(spark, sf01):
    total = brown_lm.document_scores(spark, sf01).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_less_frequent_words_are_classed_by_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(brown_lm, "CLUSTERED_WORDS", 4)
    monkeypatch.setattr(brown_lm, "CLASSES", 2)
    train = ["my cat", "my dog", "our cat", "our dog"] * 9 + ["my bird", "our bird", "their cat", "their dog"]
    model, rare = brown_lm.train_class_model(frame(spark, train))
    texts = ["my bird", "my their", "their bird", "bird their"]
    score = {texts[r.doc_id]: r.score for r in brown_lm.score_texts(frame(spark, texts), model, rare).collect()}
    # Both words occur twice; only their neighbours tell them apart.
    assert score["my bird"] > score["my their"] + 1 and score["their bird"] > score["bird their"] + 1


def test_exchange_finds_classes():
    # Symbols 0-2 are always followed by 3-5, which are followed by 0-2.
    pairs = np.zeros((7, 7))
    pairs[:3, 3:6] = pairs[3:6, :3] = [[9, 8, 7], [8, 7, 6], [7, 6, 5]]
    of = brown_lm.exchange_clusters(pairs, 6, 2, sweeps=10)
    assert len(set(of[:3])) == len(set(of[3:6])) == 1 and of[0] != of[3]


def edit_distance_to_passage(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i] + [0] * len(text)
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_bit_parallel_distance():
    draw = random.Random(3)
    for _ in range(800):
        item, text = ("".join(draw.choices(abc, k=draw.randint(0, n))) for abc, n in (("ab", 9), ("abc", 15)))
        assert decontamination.closest_passage(item, text) == edit_distance_to_passage(item, text)


def test_benchmark_items_are_found_within_their_budget(spark):
    # Made-up benchmark items and documents that quote them with errors.
    item = "which of the seven rivers of the old valley was the first to carry a bridge of stone"
    draw, texts = random.Random(8), []
    for errors in (0, 0, 2, 3, 4, 4, 5, 9, 20):
        text = list(item)
        for at in draw.sample(range(len(text)), errors):
            text[at] = draw.choice(["", "#", text[at] + "q"])
        texts.append("Before it. " + "".join(text).replace(" of ", "  OF\n") + " After it.")
    texts += [item[:40], "", None, "x" * 300_000 + item]
    benchmark = spark.createDataFrame([(7, item), (8, item.upper()), (9, None), (10, ""), (11, "a short one"), (None, item)],
                                      "item_id long, text string")
    docs = frame(spark, texts).withColumn("matches", F.lit(1))
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    budget = int(len(item) * decontamination.EDIT_RATE)
    for i, text in enumerate(texts):
        distance = edit_distance_to_passage(item, decontamination.normal_form((text or "")[-200:]))
        assert found[i] == ([(7, distance), (8, distance)] if distance <= budget else [])
    assert all(r.matches == [] for r in decontamination.find_benchmark_items(docs, benchmark.limit(0)).collect())


def test_chat_turns_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = ["plain", "</s>[INST] ok [/INST]", r"<\/s>", r"<\\/s> [\INST]", "<", "</s", "", None, "<s>" * 3, "[/INST", "\\", "😀</s>"]
    rows = [(c, t, role, text) for c, role in ((1, "user"), (2, "assistant"), (3, None), (None, "[INST]"))
            for t, text in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(df.withColumn("formatted", F.lit("clash")))
    for r in formatted.collect():
        role, text, begin, end = chat_format.parse_turn(r.formatted)
        assert (role, text) == (r.role or "", r.text or "")
        assert (r.loss_start, r.loss_end) == ((begin, end) if r.role == "assistant" else (begin, begin))
    out = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    said = "".join(t or "" for t in turns)
    for conv, role in ((1, "user"), (2, "assistant"), (3, ""), (None, "[INST]")):
        text = "".join(f"{role}\n{t or ''}\n" for t in turns)
        learned = said if role == "assistant" else ""
        assert out[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest() and out[conv].n_turns == len(turns)
        assert (out[conv].loss_chars, out[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.conversation_digests(df.limit(0)).count() == 0
