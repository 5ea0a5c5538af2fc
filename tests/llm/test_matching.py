"""Similarity joins, test items and licences against plain comparisons of all rows."""

import re

import numpy as np
import pytest

from dockline.llm import neighbours
from dockline.llm.components import components
from dockline.llm.decontamination import find_test_items, without_test_items
from dockline.llm.licence_texts import NOTICES
from dockline.llm.licences import find_licences, licence_summary
from dockline.llm.neighbours import link_near_vectors
from dockline.llm.ngram_join import near_duplicate_groups
from tests.llm.texts import SCHEMA, WORDS, classes, documents


def _shingles(words, width):
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_near_duplicates_are_those_of_all_pairs(spark, width, percent):
    rows = documents()
    sets = {row[0]: _shingles((row[1] or "").encode().lower().split(), width) for row in rows}
    want = classes(list(sets), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (5, 4), (4, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {4: 4, 5: 4}


def test_items_are_found_by_their_share_in_a_document(spark):
    rows = documents()
    items = [(1, " ".join(WORDS[:30])), (2, rows[3][1]), (3, "two words"), (4, ""), (5, None), (1, " ".join(WORDS[:30])), (6, "word")]
    docs = rows + [(900, " ".join(WORDS[3:29]), None, None, 0), (901, "some Two, words!", None, None, 0)]
    held = {i: _words(text) for i, text, *_ in docs}
    want = set()
    for item, text in items:
        words = _words(text)
        asked = _shingles(words, 5)
        for i, own in held.items():
            found = {tuple(own[k : k + min(5, len(words))]) for k in range(len(own))} & asked
            if asked and 100 * len(found) >= 80 * len(asked):
                want.add((i, item))
    frames = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in find_test_items(*frames).collect()]
    assert set(got) == want and len(got) == len(want)
    assert {r.doc_id for r in without_test_items(*frames).collect()} == set(held) - {i for i, _ in want}
    assert find_test_items(frames[0], frames[1].limit(0)).count() == 0


def test_licence_phrases_and_notices(spark):
    texts = {
        1: "One. Licensed under the Apache License, Version 2.0. mit MIT License; cc-by",
        2: "This program is free software: you may redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        3: "the terms of the license and the apache",
        4: None,
        5: "apache license " * 3000,
    }
    found = {r.doc_id: r for r in licence_summary(find_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))).collect()}
    first = found[1]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (14, 3, 4, 12)
    assert (first.base_labels, first.labels) == ("apache,cc-by,mit", "apache,apache-2.0,cc-by,mit")
    assert (found[2].base_labels, found[2].labels) == ("gpl", "gpl,gpl-notice")
    assert (found[3].n_base, found[3].first_word, found[3].labels) == (0, None, "")
    assert (found[4].n_words, found[4].score) == (0, 0.0)
    assert (found[5].n_base, found[5].last_word) == (3000, 5998)


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + rng.standard_normal(16) * (0.02 if i % 3 else 0.4)).tolist(), i % 2) for i in range(400)]
    rows += [(500 + i, (centres[0] + rng.standard_normal(16) * 0.05).tolist(), 0) for i in range(600)]
    odd = [(2000, None, 1), (2001, [], 1), (2002, [0.0] * 16, 1), (2003, [float("nan")] * 16, 1), (2004, [None] * 16, 1), (2005, rows[0][1], None), (2006, rows[0][1], 0)]
    rows += odd
    usable = [r for r in rows if r not in odd[:6]]
    units = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in usable}
    labels = {r[0]: r[2] for r in usable}
    ids = list(units)
    near = np.stack([units[i] for i in ids])
    near = (near @ near.T >= 0.98) & np.equal.outer([labels[i] for i in ids], [labels[i] for i in ids])
    place = {i: k for k, i in enumerate(ids)}
    want = classes(ids, lambda a, b: near[place[a], place[b]])
    links = {i: int(near[place[i]].sum()) - 1 for i in ids}
    got = link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        r[0]: (links.get(r[0], 0), want.get(r[0], r[0]), want.get(r[0], r[0]) == r[0]) for r in rows
    }


def test_small_groups_of_vectors_are_found_beside_a_large_one(spark, monkeypatch):
    # Small cells, drawn once a round, miss many links at first, as larger tables do.
    monkeypatch.setattr(neighbours, "CELL", 16)
    monkeypatch.setattr(neighbours, "TREES", 1)
    rng = np.random.default_rng(3)

    def near(centre):
        step = rng.standard_normal(32)
        step -= step @ centre * centre / (centre @ centre)
        return centre + 0.19 * np.linalg.norm(centre) * step / np.linalg.norm(step)

    pairs = [row for centre in rng.standard_normal((1000, 32)) for row in (centre, near(centre))]
    large = rng.standard_normal(32) + rng.standard_normal((1000, 32)) * 0.02
    rows = [(i, row.tolist(), 1) for i, row in enumerate([*pairs, *large])]
    got = {r.vec_id: r.component_id for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert sum(got[i + 1] == i for i in range(0, 2000, 2)) >= 990
    assert {got[i] for i in range(2000, 3000)} == {2000}


def test_links_within_a_component_are_counted_whole(spark, monkeypatch):
    # With cells this small, lists join the vectors of a group but lack many of its direct links.
    monkeypatch.setattr(neighbours, "CELL", 4)
    monkeypatch.setattr(neighbours, "TREES", 1)
    rng = np.random.default_rng(4)
    rows = np.repeat(rng.standard_normal((60, 16)), 10, axis=0)
    rows += rng.standard_normal(rows.shape) * 0.09
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (units @ units.T >= 0.98).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: r.n_links for r in link_near_vectors(frame).collect()} == dict(enumerate(want))


def test_every_copy_of_a_notice_is_found(spark):
    label, notice = NOTICES[0]
    text = f" {'other words ' * 20}".join([notice] * 3)
    (row,) = find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    size = len(_words(notice))
    places = [(n.first_word, n.last_word) for n in row.notices if n.label == label]
    assert places == [(i * (size + 40), i * (size + 40) + size - 1) for i in range(3)]
