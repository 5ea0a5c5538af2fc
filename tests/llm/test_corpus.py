"""Archives, mixing, sharding and classifiers: round trips, budgets and held-out accuracy."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from dockline.llm.mixing import mix_sources
from dockline.llm.perplexity import judge_quality
from dockline.llm.secret_scan import candidates, find_secrets, fit_filter
from dockline.llm.sharding import shuffle_into_shards
from dockline.llm.toxicity import score_toxicity
from dockline.llm.warc import archive_summary, read_archive, write_archive
from dockline.session import new_work_dir
from tests.llm.texts import SCHEMA, WORDS, documents


def test_an_archive_gives_back_every_payload(spark):
    copied = "<html>" + "é" * 200 + "\r\n\r\nWARC/1.1\r\n</html>"
    pages = [(3, "http://a", copied), (1, "http://b\nx", copied), (2, None, copied), (4, "u", None), (5, "u", "short"), (6, "u", "short")]
    folder = new_work_dir(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r[1:] for r in archive_summary(read_archive(spark, folder, "verify")).collect()}

    def row(text, kind="response", refers=None):
        data = (text or "").encode()
        return (len(data), hashlib.sha256(data).hexdigest(), kind, refers)

    revisit = row(copied, "revisit", 1)
    assert got == {1: row(copied), 2: revisit, 3: revisit, 4: row(None), 5: row("short"), 6: row("short")}
    responses = read_archive(spark, folder).where("record_type = 'response' and payload_bytes > 100").collect()
    assert [bytes(r.payload).decode() for r in responses] == [copied]


def test_shards_hold_every_record_once_and_do_not_change_on_a_rerun(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumn("slot", F.lit("clash"))
    got = shuffle_into_shards(docs, shards=5).toPandas()
    assert sorted(got.doc_id) == sorted(r[0] for r in documents())
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert ((got.grown_shard == got.shard) | (got.grown_shard == 5)).all()
    again = shuffle_into_shards(docs.repartition(7), shards=5).toPandas()
    order = ["doc_id", "shard", "slot", "grown_shard"]
    assert sorted(map(tuple, got[order].to_numpy())) == sorted(map(tuple, again[order].to_numpy()))
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_mixing_uses_every_record_and_meets_its_weights(spark):
    rows = [(i, " ".join(WORDS[: 10 + i % 7]), "big" if i % 10 else "small" if i % 20 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for limits in ({"max_passes": 3.0}, {"max_passes": None, "target_entropy": 0.6}):
        got = mix_sources(docs, **limits).toPandas()
        assert got.doc_id.nunique() == len(rows)
        assert not got.duplicated(["doc_id", "mix_pass"]).any()
        shares = got.groupby("source", dropna=False).agg(tokens=("tokens", "sum"), weight=("weight", "first"))
        assert (abs(shares.tokens / got.tokens.sum() - shares.weight) < 0.002).all()
        if "target_entropy" in limits:
            assert abs(-sum(w * math.log(w) for w in shares.weight) - 0.6) < 0.001
        else:
            assert got.mix_pass.max() == 2
    assert mix_sources(docs.limit(0)).count() == 0


def test_the_largest_source_is_used_once_whatever_the_sizes(spark):
    for sizes in ((18, 4), (49, 3), (107, 5)):
        rows = [(i, "word", f"s{n}") for n, size in enumerate(sizes) for i in range(1000 * n, 1000 * n + size)]
        got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
        assert sorted(got[got.source == "s0"].doc_id) == list(range(sizes[0]))
        assert got.mix_pass.min() == 0 and got.doc_id.nunique() == sum(sizes)


def test_toxic_texts_are_told_apart_when_held_out(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        words, toxic = rng.choices(WORDS, k=rng.randint(5, 120)), i % 5 == 0
        for _ in range(1 + len(words) // 30 if toxic else 0):  # insults made up of an invented stem
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "zorg" + rng.choice(WORDS)]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int")
    got = score_toxicity(docs, docs.select("doc_id", "toxic").where("doc_id % 4 <> 2")).toPandas().set_index("doc_id")
    held = got[(got.index % 4 == 2) & got.toxic.notna()]
    assert ((held.toxicity >= 0.3) == (held.toxic == 1)).mean() > 0.97
    assert got.toxicity.between(0, 1).all() and got.toxicity[5000] == got.toxicity[5001] < 0.3
    assert score_toxicity(docs, docs.select("doc_id", "toxic").limit(0)).where("toxicity is null").count() == 0


def test_perplexity_rejects_text_unlike_the_trusted(spark):
    rng = random.Random(5)
    good = [(i, "en" if i % 2 else None, " ".join(rng.choices(WORDS, k=80))) for i in range(600)]
    bad = [(1000 + i, "en", "".join(rng.choices("QWERTY%&!? ", k=300))) for i in range(30)]
    docs = spark.createDataFrame([*good, *bad, (2000, "en", None), (2001, "xx", "")], "doc_id long, lang string, text string")
    got = {r.doc_id: r.keep for r in judge_quality(docs, docs.where("doc_id < 400").select("doc_id")).collect()}
    assert len(got) == 632 and got[2000] and got[2001]
    assert not any(got[i] for i, *_ in bad)
    assert sum(got[i] for i, *_ in good) >= 595
    assert judge_quality(docs, docs.limit(0).select("doc_id")).where("not keep").count() == 0


def test_secrets_are_told_from_other_long_tokens(spark):
    # All credentials and findings here are made up for the test.
    rng = random.Random(6)

    def finding(secret):
        token = "".join(rng.choices("0123456789abcdef", k=32))
        return f"{rng.choice(WORDS)} {'password=' if secret else 'commit '}{token} {rng.choice(WORDS)}"

    judge = fit_filter(spark.createDataFrame([(finding(i % 2), i % 2) for i in range(400)], "text string, secret int"))
    texts = [(i, finding(i % 2), None) for i in range(40)] + [(100, None, None), (101, "", "x"), (102, "no candidate here", "x")]
    got = find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string"), judge).collect()
    assert {r.doc_id: r.secret for r in got} == {i: i % 2 == 1 for i in range(40)}
    assert all(len(r.shown) < 15 for r in got)


def test_known_words_in_a_senseless_order_are_surprising(spark):
    rng = random.Random(8)
    # All words begin and end alike, so that only whole words before a word tell which one follows.
    sentences = [" ".join(f"inter{word}ation" for word in rng.choices(WORDS, k=12)) for _ in range(40)]
    good = [(i, "en", " ".join(rng.choices(sentences, k=8))) for i in range(300)]
    mixed = [(1000 + i, "en", " ".join(rng.sample(good[i][2].split(), 96))) for i in range(30)]
    # The only trusted documents of a language; each must count for its threshold.
    rare = [(2000 + i, "xx", " ".join(rng.choices(sentences, k=8))) for i in range(3)]
    docs = spark.createDataFrame([*good, *mixed, *rare], "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in judge_quality(docs, docs.where("doc_id < 200 or doc_id >= 2000").select("doc_id")).collect()}
    assert not any(got[i].keep for i, *_ in mixed)
    assert sum(got[i].keep for i, *_ in good) >= 290
    assert all(got[i].keep for i, *_ in rare) and got[2000].threshold != got[0].threshold


def test_assigned_values_and_passwords_in_urls_are_candidates(spark):
    # All credentials here are made up for the test.
    texts = ["password = hunter2!", "api_key=QWERTYUIOPASDFGHJKLZ", "postgres://admin:s3cr3t@db/prod", 'the secret: "abc"; then', "no password here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.in_doc_id, r.word, r.token) for r in candidates(docs, ["doc_id"], "text", None).collect()]
    assert sorted(got) == [(0, 2, "hunter2!"), (1, 0, "QWERTYUIOPASDFGHJKLZ"), (2, 0, "s3cr3t"), (3, 2, "abc")]
