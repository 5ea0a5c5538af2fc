"""Subwords, infill texts and the tree of conversations, against the tokenizers library and plain Python."""

import hashlib
import os
import random
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockline.llm.infill import original_text, to_infill
from dockline.llm.prefix_trie import build_trie, end_digests
from dockline.llm.subwords import decode, encode
from tests.llm.texts import SCHEMA, documents

ODD = ["İstanbul's ǅ é x\x1cy", "<|endoftext|>tail<|startoftext|>", "a" * 3000, "=-" * 700, "　日本 12345 don't", " "]


def test_texts_are_encoded_as_by_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(2)
    made = ["".join(rng.choices("aabcdethinrsx's é!=|1\t\n", k=rng.randint(1, 60))) for _ in range(3000)]
    rows = documents() + [(1000 + i, text, None, None, 7) for i, text in enumerate([*ODD, *made])]
    with open(path, encoding="utf-8") as file:
        content = file.read()
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_shingles", "decoded")
    both = decode(encode(docs, content, decoded_column="at_once"), content)
    got = {r.doc_id: r for r in both.collect()}
    assert len(got) == len(rows)
    for (doc_id, text, *_), want in zip(rows, library.encode_batch([r[1] or "" for r in rows], add_special_tokens=False), strict=True):
        assert got[doc_id].ids == want.ids, text[:80]
        assert got[doc_id].decoded == got[doc_id].at_once == library.decode(want.ids, skip_special_tokens=False)
    assert encode(docs.limit(0), content).count() == 0
    missing = spark.createDataFrame([(1, None), (2, []), (3, [343, 49407])], "n long, ids array<int>")
    assert [r.decoded for r in decode(missing, content).orderBy("n").collect()] == ["", "", library.decode([343, 49407], skip_special_tokens=False)]


def plain_infill(doc_id, text):
    """Number of units, form, prefix and middle length, and the rearranged text, by the rules in plain Python."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_texts_follow_the_rules_and_can_be_restored(spark):
    texts = [*ODD, "holds a <M> mark", "😀é<P<S\n\nx", "<", "word"] * 12
    rows = documents() + [(1000 + i, text, None, None, 7) for i, text in enumerate(texts)] + [(None, "no id here", None, None, 7), (3, "id again", None, None, 7)]
    made = to_infill(spark.createDataFrame(rows, SCHEMA).withColumn("infill", F.lit("clash")))
    got = made.withColumn("back", original_text(F.col("infill"), F.col("infill_form"))).collect()
    assert len(got) == len(rows) and {r.infill_form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.infill_units, r.infill_form, r.prefix_chars, r.middle_chars, r.infill) == plain_infill(r.doc_id, r.text or "")
        assert r.back == (r.text or "") and r.n_shingles == 7
    assert to_infill(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_trie(talks):
    """All nodes of the tree, by comparing every beginning with every conversation."""
    members = {}
    for conversation, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conversation)
    rows, inner = {}, {node[:-1] for node in members if node}
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = sorted(c for c in own if len(talks[c]) == len(node))
        rows[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(own),
            sum(len(other) == len(node) + 1 for other in below),
            sum(other not in inner for other in below),
            sum((len(members[other]) - 1) * len(re.findall(r"[^ \t-\r]+", other[-1][1])) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None,
        )
    return rows


def test_the_tree_of_conversations_equals_one_made_by_comparing_all(spark):
    rng, talks = random.Random(3), {7: [], 8: []}
    for conversation in range(10, 130):
        start = rng.choice(list(talks.values()))
        turns = start[: rng.randint(0, len(start))] + [(rng.choice(["user", "", "bot"]), rng.choice(["a b", "", "c\td\ne", "f"])) for _ in range(rng.randint(0, 5))]
        talks[conversation] = turns
    talks[-5] = talks[130] = [("user", f"turn {i // 3}") for i in range(150)]  # deeper than two levels of bands
    talks[131] = talks[130][:140]
    rows = [(c, i or None, role or None, text or None, 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    trie = build_trie(turns, spark.createDataFrame([(c,) for c in talks], "id long"))
    got = trie.nodes.join(end_digests(trie.ends), "node", "left").collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in got} == plain_trie(talks)
    assert build_trie(turns.limit(0)).nodes.count() == 0
