"""Near copies, their sketches and their components, against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from airgauge.llm import frames, near_copies, queries, queries_sql, sketches
from airgauge.llm.arrays import mix64
from airgauge.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    run_documents_sql,
    make_edge_case_corpus,
    prose,
)
from tests.support import assert_same_table, make_df, collect_sorted_rows


def find_connected_components(nodes, links):
    groups = {node: {node} for node in nodes}
    for one, other in links:
        if groups[one] is not groups[other]:
            joined = groups[one] | groups[other]
            groups.update(dict.fromkeys(joined, joined))
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_duplicates(texts, words, percent):
    split = [text.lower().split() for text in texts]
    sets = [
        {tuple(own[at : at + words]) for at in range(max(len(own) - words + 1, 1))}
        for own in split
    ]
    pairs = combinations(range(len(texts)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    reached = find_connected_components(range(len(texts)), links)
    return [
        (node, len(sets[node]), least, node == least) for node, least in reached.items()
    ]


def generate_near_duplicates(seed, count):
    """Edited copies of two related texts, and a passage with own words; many are borderline."""
    generator, texts = random.Random(seed), []
    for number in range(count):
        words = prose(1, 90).split() + prose(2 + number % 2, 10).split()
        for _ in range(generator.randrange(6)):
            words[generator.randrange(100)] = f"edit{generator.randrange(3)}"
        texts += [
            " ".join(words),
            f"{prose(9, 60)} {prose(number + 99, generator.randrange(14))}",
        ]
    return texts


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_and_agree_as_the_sets_do(size):
    agreements = []
    for trial in range(200):
        hashes = mix64(np.arange(trial * size, (trial + 1) * size, dtype=np.uint64))
        one, other = (
            sketches.build_similarity_sketch(part, 64)
            for part in (hashes, hashes[size // 3 :])
        )
        assert (
            np.minimum(other, sketches.build_similarity_sketch(hashes[: size // 3], 64))
            == one
        ).all()
        assert (one >> np.uint64(48)).max() < 128
        agreements.append((one == other).mean())
    assert np.mean(agreements) == pytest.approx(2 / 3, abs=0.015)
    assert np.var(agreements) < 1.25 * (2 / 9) / 64


def test_components_of_a_path_a_hub_and_random_links(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_ROWS", 20)
    generator = random.Random(1)
    links = [(n, n + 1) for n in range(60)] + [(199, n) for n in range(100, 200)]
    links += [
        (generator.randrange(-200, 0), generator.randrange(-200, 0)) for _ in range(150)
    ]
    reached = find_connected_components(range(-200, 200), links)
    found = connected_components(make_df(spark, "one bigint, other bigint", links))
    assert collect_sorted_rows(found) == [
        (node, least) for node, least in reached.items() if node != least
    ]


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_ROWS", 100)
    texts = generate_near_duplicates(1, 200)
    assert collect_sorted_rows(
        near_copies.find_near_duplicates(corpus(spark, texts), 3, 85)
    ) == brute_force_near_duplicates(texts, 3, 85)


def test_one_bucket_for_everything_loses_no_link(spark, monkeypatch):
    def one_bucket(*_):
        return [0]

    one_bucket.__module__ = near_copies.__name__
    monkeypatch.setattr(near_copies, "band_keys", one_bucket)
    texts = generate_near_duplicates(2, 60)
    assert collect_sorted_rows(
        near_copies.find_near_duplicates(corpus(spark, texts))
    ) == brute_force_near_duplicates(texts, 5, 80)


def test_a_crowd_just_below_the_threshold_is_not_compared_pair_by_pair(
    spark, monkeypatch
):
    generator = random.Random(3)
    texts = []
    compared = []
    for number in range(400):
        words = prose(1, 150).split()
        for at in generator.sample(range(150), 3):
            words[at] = f"edit{number}"
        texts.append(" ".join(words))
    verified = near_copies._NearCopies._verified

    def count_and_verify(self, pairs, texts):
        compared.append(pairs.select("node", "other").distinct().count())
        return verified(self, pairs, texts)

    monkeypatch.setattr(near_copies._NearCopies, "_verified", count_and_verify)
    found = near_copies.find_near_duplicates(corpus(spark, texts), 3, 85)
    assert collect_sorted_rows(found) == brute_force_near_duplicates(texts, 3, 85)
    assert sum(compared) < 10 * len(texts)


def test_the_threshold_is_inclusive_and_links_chain(spark):
    words = [f"w{number}" for number in range(60)]
    texts = [" ".join(words[:end]) for end in (42, 36, 31, 26)] + [
        "A b",
        "a\tB",
        "a",
        "É",
        "é",
    ]
    found = near_copies.find_near_duplicates(corpus(spark, texts), 3, 85)
    assert [row[1:3] for row in collect_sorted_rows(found)] == [
        *[(40, 0), (34, 0), (29, 0), (24, 3)],
        *[(1, 4), (1, 4), (1, 6), (1, 7), (1, 8)],
    ]


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    one, two, three = (prose(seed, 90) for seed in (1, 2, 3))
    rows = [
        (1, one),
        (5, f"{one} x"),
        (5, two),
        (9, f"{two} x"),
        (7, three),
        (7, f"{three} x"),
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    assert collect_sorted_rows(near_copies.find_near_duplicates(docs)) == [
        *[(1, 86, 1, True), (5, 86, 5, True), (5, 87, 1, False)],
        *[(7, 86, 7, True), (7, 87, 7, True), (9, 87, 5, False)],
    ]
    *others, of_three = collect_sorted_rows(near_copies.drop_near_duplicates(docs))
    assert others == [(1, one), (5, two)] and of_three in rows[-2:]


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    text, compared = prose(1, 90), []
    docs = make_df(
        spark, "doc_id bigint, text string", [(1, text), (2, f"{text} x")] * 300
    )

    def count_and_map(rows, *arguments):
        if "other_text" in rows.columns:
            compared.append(rows.count())
        return frames.map_rows(rows, *arguments)

    monkeypatch.setattr(near_copies, "map_rows", count_and_map)
    found = collect_sorted_rows(near_copies.find_near_duplicates(docs))
    assert found == [(1, 86, 1, True)] * 300 + [(2, 87, 1, False)] * 300
    assert sum(compared) == 1


def test_odd_rows_and_an_empty_table(spark):
    docs = make_edge_case_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (10, f"x {EDGE_CASE_ROWS[3][1]}"),
            (11, EDGE_CASE_ROWS[8][1]),
        ],
    )
    found = collect_sorted_rows(near_copies.find_near_duplicates(docs))
    assert len(found) == len(EDGE_CASE_ROWS) + 2
    assert found[:5] == [
        (None, 86, None, True),
        (-9, 1, -9, True),
        *[(n, 0, n, True) for n in (1, 2, 3)],
    ]
    assert [row[::2] for row in found if not row[3]] == [(10, 4)]
    assert_same_table(
        near_copies.drop_near_duplicates(docs),
        docs.filter("NOT doc_id <=> 10").distinct(),
    )
    assert near_copies.find_near_duplicates(make_edge_case_corpus(spark, [])).isEmpty()


def test_the_query_agrees_with_sql(spark, data_dir):
    expected = run_documents_sql(data_dir, queries_sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_table(queries.near_copy_groups(spark, data_dir), expected)
