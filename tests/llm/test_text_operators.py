"""Small hand-made rows (all texts are made up for the tests), brute-force versions and round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from feedrank.llm import (byte_pairs, decontamination, language, near_duplicates, quality, secrets, sharding, templates, toxicity,
                          winnowing)

ODD_TEXTS = ["", " ", "a", "  a\t b \n\n c  ", "don't 12 ½ 漢字🙂 !!\x00?", "<|endoftext|>", "x" * 5000, "É" * 70 + " 　 y"]
DOCS = "doc_id long, text string, lang string, shard string"


def rows(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], DOCS)


def test_byte_pairs_equal_the_reference_tokenizer_and_reverse(spark):
    path = byte_pairs.default_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(byte_pairs.load_ranks(path))},
                                 special_tokens={})
    coded = rows(spark, [None, *ODD_TEXTS]).select("text", byte_pairs.encoder(spark, path, offsets=True)("text").alias("t"))
    for text, t, back in coded.select("*", byte_pairs.decoder(spark, path)("t.ids")).collect():
        assert t.ids == expected.encode_ordinary(text or "") and back == (text or "")
        assert len(t.starts) == len(t.ids) and (not t.ids or (t.starts[0], t.ends[-1]) == (0, len(text)))


def test_appending_a_shard_moves_keys_into_it_alone(spark):
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump(keys, 16), sharding.jump(keys, 17)
    assert set(after[before != after]) == {16} and abs((before != after).mean() - 1 / 17) < 0.01
    assert np.bincount(before).min() > 1000
    placed = sharding.assign_shards(rows(spark, [None, "a", "a"]), "doc_id", 4)
    assert placed.columns == ["doc_id", "text", "lang", "shard"] and placed.where("shard between 0 and 3").count() == 3


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", "  ", "one two", "ONE  two", "one two three"]
    for group in range(3):
        words = [f"{group}{w}" for w in base]
        for _ in range(14):
            edited = list(words)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = f"new{rng.random()}"
            texts.append(" ".join(edited))
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicates(rows(spark, texts), percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), c) for s, c in zip(sets, root)]
    assert near_duplicates.near_duplicates(rows(spark, []), percent=85).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in near_duplicates.components(edges).collect()} == {(i, 1) for i in range(1, 41)}


def test_winnowing_finds_every_long_shared_run(spark):
    rng = random.Random(5)
    noise = lambda n: [f"{rng.randrange(10**6):06d}" for _ in range(n)]
    shared = noise(12)
    pairs = [(" ".join(noise(40) + shared + noise(k)), " ".join(noise(k + 30) + shared + noise(20))) for k in range(12)]
    table = spark.createDataFrame(pairs, "a string, b string").select(*[winnowing.hashes_of(winnowing.fingerprint(F.col(c))).alias(c) for c in "ab"])
    assert table.where(winnowing.likeness(F.col("a"), F.col("b")) > 0).count() == len(pairs)
    odd = rows(spark, [None, "", "a b", "a b", "x " * 3000]).select(winnowing.fingerprint(F.col("text")).alias("p")).collect()
    assert odd[0] == odd[1] and odd[2] == odd[3] and len(odd[4].p) >= 1


def test_next_row_in_descending_order_wraps_around(spark):
    dealt = winnowing.deal_ranges(spark.range(0, 100).withColumnRenamed("id", "k"), "k")
    found = dealt.select("k", "_guest", winnowing.next_smaller(F.col("k")).alias("next")).where("not _guest").collect()
    assert {r.k: r.next for r in found} == {k: (k - 1) % 100 for k in range(100)}


def test_reworded_benchmark_items_are_caught(spark):
    item = "a train leaves the old station with 12 wagons and 30 km later it has lost 12 boxes of fresh fruit"
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    texts = [f"some words before. {item} and after", item.replace("12", "15").replace("30 km", "44 miles"),
             item.replace("12 boxes", "99 boxes"), "a text about trains that leave no trace of any question at all here", None, ""]
    got = {r.doc_id: r.reworded for r in decontamination.leaks(rows(spark, texts), items).collect()}
    assert got == {0: False, 1: True}


def test_exact_copies_are_found_at_every_position_and_length(spark):
    words = "Seven old boats cross the wide bay before any light wind comes up again".split()
    texts = [" ".join(words[:n]) for n in (5, 8, 9, 10, 15)] + ["Add 12 and 15 and 18 then 21 24 27 30 33", "Yes"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [" ".join(["so"] * shift + [t, "and more"]) for t in texts for shift in range(4)] + ["yes!"]
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(rows(spark, docs), items).collect()}
    assert {(4 * i + shift, i) for i in range(6) for shift in range(4)} <= got
    assert {d for d, i in got if i == 6} == {28}


def test_secrets_are_redacted_and_lookalikes_stay(spark):
    counts = {w: 50 for w in "the and station letter morning garden window market people water house river".split()}
    scanner = secrets.fit_scanner(spark, counts)
    held_out = secrets.starter_findings(sorted(counts), 600, seed=77)
    assert np.mean([bool(scanner.scan(t)) == bool(y) for t, y in held_out]) > 0.97
    out = [r[0] for r in rows(spark, ['the token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" here', "the morning garden", None, ""])
           .select(secrets.redacted(spark, scanner)("text")).collect()]
    assert out == [f'the token = "{secrets.REDACTED}" here', "the morning garden", None, ""]


def test_short_passwords_and_values_with_signs_are_redacted(spark):
    scanner = secrets.fit_scanner(spark, {w: 50 for w in "the and station letter morning garden window market people water house river".split()})
    # The passwords are made up for the test.
    for text, value in [("use password=hunter2024 here", "hunter2024"), ('pwd = "Xy7!kQ9$zR2#"', "Xy7!kQ9$zR2#"), ("dbPassword: abcdefGH1234!$9, then", "abcdefGH1234!$9")]:
        assert scanner.redact(text) == text.replace(value, secrets.REDACTED)
    for text in ["password: garden", "the key: water and house", "at 12:30 the market = closed", "password="]:
        assert scanner.redact(text) == text


def test_pages_lose_their_template(spark):
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><div class="menu"><a href="/">Home</a></div>'
            '<div class="x1"><div class="text"><h2>Title {0}</h2><p>Fish &amp;\n chips {0}<br>more<p>last {0}</div>'
            '<div class="comments">nice {0}</div></div><footer>about us</footer></body></html>')
    data = [(i, "http://Host/a", page.format(i)) for i in range(12)] + [(90, None, None), (91, "x", ""), (92, "http://b/", "plain <b>words</b>")]
    got = {r.page_id: r.text for r in templates.extract_articles(spark.createDataFrame(data, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3\nFish & chips 3\nmore\nlast 3"  # "more" stands on every page, but inside the article
    assert (got[90], got[91], got[92]) == ("", "", "plain words")


def articles(spark, data):
    table = spark.createDataFrame(data, "page_id long, url string, html string")
    return {r.page_id: r.text for r in templates.extract_articles(table).collect()}


def test_odd_pages_and_small_hosts_leave_the_template_in_force(spark):
    page = '<html><body><div class="a">Call us today</div><div class="b"><p>Story {0} of {0}</p></div><div class="c">Since 1990</div></body></html>'
    odd = [None, "", "no markup", page.format(99)[:60], '<html><body><div class="error">Gone</div></body></html>']
    data = [(i, "http://large/", page.format(i)) for i in range(12)] + [(20 + i, "http://large/", p) for i, p in enumerate(odd)]
    data += [(30 + i, "http://small/", page.format(i).replace("us today", "our office")) for i in range(3)]
    data += [(40 + i, "http://copies/", f"<html><body><p>One long article on many addresses<p>{i}</body></html>") for i in range(4)]
    got = articles(spark, data)
    assert [got[i] for i in (3, 22, 24, 31)] == ["Story 3 of 3", "no markup", "Gone", "Story 1 of 1"]
    assert got[41] == "One long article on many addresses\n1"


def test_titles_and_leads_beside_a_long_body_stay(spark):
    page = ('<html><body><div class="x"><a href="/">Link {0}</a></div><article><h1>{1}</h1><div class="body"><p>' + "long text {0} " * 60
            + "</p></div><p>End {0}</p></article></body></html>")
    titles = ["Title {0}", '<a href="/{0}">Title {0}</a>']
    got = articles(spark, [(i, f"http://h{i % 2}/", page.format(i, titles[i % 2].format(i))) for i in range(24)])
    assert all(got[i].startswith(f"Title {i}\nlong text") and got[i].endswith(f"\nEnd {i}") for i in range(24))


def test_toxic_words_survive_inserted_characters(spark):
    clean = [("the quiet river runs past green fields and old houses " * 2 + str(i), 0.0) for i in range(60)]
    toxic = [(f"well{i} stupid people{i} are idiot folk{i} said{i} stupid", 1.0) for i in range(40)]
    model = toxicity.fit_toxicity(spark.createDataFrame(clean + toxic, "text string, label double"))
    assert model.score("you are a stuxpid and an idi0t") > 0.5 > model.score("the green river runs")
    assert model.score(None) == model.score("") < 0.3 and model.score("word" * 9000) < 0.5


@pytest.mark.parametrize("job, truth, least", [(toxicity.document_toxicity, "toxic", 0.85), (quality.document_quality, "quality", 0.95)])
def test_held_out_labels_are_predicted(spark, job, truth, least):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    scored = job(spark, data)
    assert scored.where("score between 0 and 1").count() == spark.read.parquet(f"{data}/documents.parquet").count()
    hits = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col(truth) == F.col("predicted")).cast("int"))).first()[0]
    assert hits >= least


def test_held_out_languages_are_predicted(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, data).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    model = language.LanguageFilter.build({"xx": next(language.grams("some words")), "yy": next(language.grams("andere worte"))})
    assert model.predict("words")[0] == "xx" and model.predict(None) == model.predict("12 !") == (language.UNKNOWN, 0.0)


def test_pipeline_keeps_columns_and_reverses_tokens(spark):
    import corpus_pipeline
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = corpus_pipeline.run(spark, data)
    assert 0 < out.count() < spark.read.parquet(f"{data}/documents.parquet").count() and out.where("not reversible").count() == 0


def test_any_number_of_languages(spark):
    # Seventy made-up languages, each with words of its own letter.
    texts = {f"l{i:02}": " ".join(chr(0x4E00 + i) * n for n in range(3, 9)) for i in range(70)}
    model = language.LanguageFilter.build({name: np.concatenate([*language.grams(text)]) for name, text in texts.items()})
    assert all(model.predict(text)[0] == name for name, text in texts.items())
    none = language.fit_filter(rows(spark, []), "text", "lang")
    assert none.predict("words") == (language.UNKNOWN, 0.0)


def test_values_in_long_texts_without_spaces_are_found_in_one_pass():
    # The passwords are made up for the test.
    text = "&".join(["password=hunter2024"] * 50_000)
    found = secrets.assigned(text)
    assert len(found) == 50_000 and {text[a:b] for a, b in found} == {"hunter2024"}
    assert secrets.assigned("a=b" * 300_000) == []
