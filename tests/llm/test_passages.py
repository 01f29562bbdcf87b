"""Tests for fuzzy passage matching, using quadratic chaining, edit distance and injected duplicates."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmart.llm import chaining, partners, queries
from clickmart.llm.chaining import (
    GAP_COST,
    Aligner,
    Passage,
    chain_scores,
    group_into_regions,
    wavefronts,
)
from clickmart.llm.partners import SearchConfig
from clickmart.llm.passages import find_repeated_passages, remove_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_texts,
    with_clashing_columns,
    words,
)


def edit_distance(target, source):
    row = list(range(len(source) + 1))
    for i, word in enumerate(target, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (word != source_word), prev_row[j + 1] + 1, row[j] + 1
                )
            )
    return row[-1]


def join_words(*parts):
    return " ".join(word for part in parts for word in part)


@settings(deadline=None, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 300), st.integers(0, 300), st.integers(1, 9))).map(
        sorted
    )
)
def test_chain_scores_match_quadratic_recurrence(matches):
    scores = []
    for x, y, length in matches:
        gains = [
            score - GAP_COST * (x + y - u - v - 2 * size)
            for score, (u, v, size) in zip(scores, matches)
            if u + size <= x and v + size <= y
        ]
        scores.append(length + max([0, *gains]))
    assert chain_scores(matches)[0] == pytest.approx(scores)


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wavefronts_match_reference_edit_distance(target, source):
    ends = (
        front.get(len(source) - len(target)) for front in wavefronts(target, source)
    )
    assert next(n for n, end in enumerate(ends) if end == len(target)) == edit_distance(
        target, source
    )


def test_finds_and_removes_injected_passages_among_edge_cases(spark):
    rng = random.Random(1)
    passage = words(rng, 200)
    long_passage = words(rng, 100_000)
    edited = list(passage)
    for pos in range(190, 0, -15):
        edited[pos : pos + 1] = rng.choice([[], ["CHANGED"], ["MORE", edited[pos]]])
    injected = [
        join_words(words(rng, 30), passage, words(rng, 30)),
        join_words(["é😀"], passage[20:70], ["ü"]),
        join_words(["x"], passage[20:69], ["y"]),
        join_words(words(rng, 80), edited, words(rng, 80)),
        join_words(passage[120:], words(rng, 150), passage[:60]),
        join_words(long_passage),
        join_words(long_passage, ["x"] * 9, passage),
        join_words(words(rng, 60) * 2),
    ]
    texts = [*injected, *EDGE_CASE_TEXTS]
    docs = make_documents(
        spark, [*texts, texts[1], texts[0]], ids=[*range(len(texts)), 1, None]
    )
    docs = with_clashing_columns(docs)
    passages = find_repeated_passages(docs)
    rows = passages.collect()
    actual = {
        (row.doc_id, row.source_doc_id, row.first_word, row.n_words) for row in rows
    }
    assert {match for match in actual if match[0] < len(injected)} == {
        (1, 0, 1, 50),
        (3, 0, 80, len(edited)),
        (4, 0, 0, 80),
        (4, 0, 230, 60),
        (6, 5, 0, 100_000),
        (6, 0, 100_009, 200),
        (7, 7, 60, 60),
    }
    for row in rows:
        target = texts[row.doc_id][row.start : row.end].split()
        source = texts[row.source_doc_id].split()[row.source_first_word :][
            : row.source_n_words
        ]
        edits = 0 if target == source else edit_distance(target, source)
        assert len(target) == row.n_words
        assert row.similarity == pytest.approx(
            1 - edits / max(len(target), len(source))
        )
    cleaned = collect_by_id(remove_passages(docs, passages))
    expected = {0: texts[0], 1: "é😀  ü", 8: None, len(texts) - 1: " "}
    assert {doc_id: cleaned[doc_id].clean_text for doc_id in expected} == expected


def test_finds_frequent_passage_when_all_fragments_occur_earlier(spark):
    rng = random.Random(2)
    passage = words(rng, 50)
    parts = [
        passage[start : start + size]
        for size in (9, 41, 49)
        for start in range(51 - size)
    ]
    fragments = [
        join_words([f"c{i}"] * 9, part, [f"d{i}"] * 9) for i, part in enumerate(parts)
    ]
    copies = [join_words([f"a{i}"] * 9, passage, [f"b{i}"] * 9) for i in range(100)]
    # Add copies with one synthetic edit each.
    for i in range(10, 40):
        edited = [*passage[:i], f"changed{i}", *passage[i + 1 :]]
        copies.append(join_words([f"e{i}"] * 9, edited, [f"f{i}"] * 9))
    rows = find_repeated_passages(make_documents(spark, fragments + copies)).collect()
    actual = sorted(
        (row.doc_id - len(fragments), row.source_doc_id, row.n_words) for row in rows
    )
    assert actual == [(i, len(fragments), 50) for i in range(1, 130)]


@pytest.mark.parametrize("tile_rows", [8, 1000])
def test_finds_edited_passage_when_both_halves_are_frequent(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr("clickmart.llm.partners.TILE_ROWS", tile_rows)
    monkeypatch.setattr("clickmart.llm.partners._PASS_BYTES", 10_000 * tile_rows)
    monkeypatch.setattr("clickmart.llm.partners._MOST_PASSES", 2)
    rng = random.Random(5)
    passage = words(rng, 60)
    lines = [
        join_words(half, words(rng, 80)) for half in [passage[:30], passage[30:]] * 20
    ]
    # The last document has one synthetic edit.
    texts = [
        *lines,
        join_words(passage),
        join_words(passage[:21], ["CHANGED"], passage[22:]),
    ]
    rows = find_repeated_passages(make_documents(spark, texts)).collect()
    actual = [
        (row.doc_id, row.source_doc_id, row.first_word, row.n_words) for row in rows
    ]
    assert actual == [(41, 40, 0, 60)]


def test_chains_distant_in_either_text_get_separate_regions():
    first = [(0, 0, 60)]
    nearby = [(90, 100, 60)]
    far_in_source = [(200, 9000, 60)]
    far_in_target = [(5000, 20, 60)]
    assert sorted(
        group_into_regions([nearby, far_in_source, first, far_in_target], 1000)
    ) == [[nearby, first], [far_in_source], [far_in_target]]
    assert group_into_regions([], 1000) == []


def test_handles_many_documents_quoting_both_ends_of_long_source(
    spark, monkeypatch, configured
):
    monkeypatch.setattr("clickmart.llm.passages.REQUESTS_PER_BUNDLE", 300)
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    source = words(random.Random(3), 300_000)
    quoting_texts = [
        join_words(source[:60], [f"a{i}"] * 150, source[-60:]) for i in range(1000)
    ]
    rows = find_repeated_passages(
        make_documents(spark, [join_words(source), *quoting_texts])
    ).collect()
    actual = [
        (row.doc_id, row.source_doc_id, row.source_first_word, row.n_words)
        for row in rows
    ]
    quote_starts = (0, len(source) - 60)
    quotes = [
        (doc_id, 0, start, 60) for doc_id in range(1, 1001) for start in quote_starts
    ]
    filler_repeats = [(doc_id, doc_id, 60, 100) for doc_id in range(1, 1001)]
    assert sorted(actual) == sorted(quotes + filler_repeats)


def test_aligns_long_text_with_reversed_paragraph_order():
    source = range(100_000)
    source_starts = range(99_900, -1, -100)
    target = [
        word
        for src_start in source_starts
        for word in source[src_start : src_start + 100]
    ]
    offsets = [(100 * i, src_start) for i, src_start in enumerate(source_starts)]
    chains = [[(start + 40, src_start + 40, 10)] for start, src_start in offsets]
    expected = [
        Passage(start, start + 100, src_start, src_start + 100, 0)
        for start, src_start in offsets
    ]
    assert Aligner(target, source, 50, 0.8).passages(chains) == expected


def test_recall_of_edited_passages(spark):
    rng = random.Random(4)
    texts = []
    expected_pairs = {}
    for size, edits in [(60, 3), (60, 6), (100, 10), (100, 15), (200, 30), (200, 36)]:
        for _ in range(200):
            edited = list(passage := words(rng, size))
            for pos in sorted(rng.sample(range(size), edits), reverse=True):
                edited[pos : pos + 1] = rng.choice(
                    [[], ["CHANGED"], ["MORE", edited[pos]]]
                )
            texts += [
                join_words(words(rng, 40), variant, words(rng, 40))
                for variant in (passage, edited)
            ]
            expected_pairs.setdefault((size, edits), set()).add(
                (len(texts) - 1, len(texts) - 2)
            )
    rows = find_repeated_passages(make_documents(spark, texts)).collect()
    actual = {(row.doc_id, row.source_doc_id) for row in rows}
    assert actual <= set().union(*expected_pairs.values())
    recalls = {
        case: len(pairs & actual) / len(pairs) for case, pairs in expected_pairs.items()
    }
    assert min(recalls.values()) >= 0.98, recalls


def test_seed_length_equals_guaranteed_exact_match_length():
    assert [
        SearchConfig(50, min_similarity).seed_words
        for min_similarity in (0.6, 0.8, 0.9, 1)
    ] == [2, 4, 8, 50]


def test_recall_of_short_passages_with_many_edits(spark):
    # The synthetic edits leave the first two and last two words of each passage intact.
    rng, injected = random.Random(6), []
    for size, percent, _ in product((50, 60, 100), (15, 20), range(50)):
        passage, edited = words(rng, size), []
        while len(edited) < 50:
            edited = list(passage)
            for pos in sorted(
                rng.sample(range(2, size - 2), size * percent // 100), reverse=True
            ):
                edited[pos : pos + 1] = rng.choice(
                    [[], ["CHANGED"], ["MORE", edited[pos]]]
                )
        injected.append((f"{percent}% of {size}", passage, edited))
    for size, step, _ in product((50, 60, 100), (5, 6, 7, 8), range(25)):
        edited = list(passage := words(rng, size))
        for pos in range(rng.randrange(2, step), size - 2, step):
            edited[pos] = "CHANGED"
        injected.append((f"every {step}th of {size}", passage, edited))
    texts = [
        join_words(words(rng, 40), variant, words(rng, 40))
        for _, *variants in injected
        for variant in variants
    ]
    rows = find_repeated_passages(make_documents(spark, texts)).collect()
    actual = {(row.doc_id, row.source_doc_id) for row in rows}
    cases = {(2 * i + 1, 2 * i): case for i, (case, *_) in enumerate(injected)}
    assert actual <= cases.keys()
    missed = Counter(cases[pair] for pair in cases.keys() - actual)
    assert not missed, str(missed)


def test_finds_and_removes_repeats_within_document(spark):
    rng = random.Random(7)
    far_repeat, near_repeat, block, line, short_repeat = (
        words(rng, size) for size in (70, 60, 60, 10, 10)
    )
    # Apply one synthetic edit.
    edited = [*near_repeat[:21], "CHANGED", *near_repeat[22:]]
    texts = [
        join_words(words(rng, 300), far_repeat, words(rng, 3000), far_repeat),
        join_words(near_repeat, ["é😀"], edited),
        join_words(block * 5),
        join_words(line * 22),
        join_words(short_repeat * 9),
    ]
    docs = make_documents(spark, texts)
    passages = find_repeated_passages(docs)
    actual = passages.select(
        "doc_id", "source_doc_id", "first_word", "n_words", "source_first_word"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (0, 0, 3370, 70, 300),
        (1, 1, 61, 60, 0),
        (2, 2, 60, 240, 0),
        (3, 3, 50, 170, 0),
    ]
    cleaned = collect_by_id(remove_passages(docs, passages))
    remaining_words = [cleaned[doc_id].clean_text.split() for doc_id in (1, 2, 3, 4)]
    assert remaining_words == [[*near_repeat, "é😀"], block, line * 5, short_repeat * 9]


def test_handles_empty_input(spark):
    assert find_repeated_passages(make_documents(spark, [])).collect() == []


def test_query_covers_all_exact_repeats(spark, sample_dir):
    rows = queries.repeated_passages(spark, sample_dir).collect()
    assert all(row.similarity >= 0.8 and row.n_words >= 50 for row in rows)
    covered = {
        (row.doc_id, row.first_word + offset)
        for row in rows
        for offset in range(row.n_words)
    }
    first_seen, repeated = {}, set()
    for doc_id, text in sorted(read_texts(sample_dir).items()):
        tokens = text.encode().lower().split()
        for start in range(len(tokens) - 49):
            first = first_seen.setdefault(
                tuple(tokens[start : start + 50]), (doc_id, start)
            )
            if first <= (doc_id, start - 50):
                repeated.update((doc_id, start + offset) for offset in range(50))
    assert repeated and repeated <= covered


def test_seeds_are_filtered_in_separate_passes(spark, monkeypatch):
    seed_counts = []
    original_join = partners.lookup_join

    def counting_join(seeds, *args, **kwargs):
        seed_counts.append(seeds.count())
        return original_join(seeds, *args, **kwargs)

    monkeypatch.setattr(partners, "lookup_join", counting_join)
    monkeypatch.setattr(partners, "_PASS_BYTES", 5000)
    monkeypatch.setattr(partners, "_MOST_PASSES", 1)
    docs = make_documents(spark, [join_words(words(random.Random(8), 200) * 2)])
    rows = find_repeated_passages(docs).collect()
    assert [(row.first_word, row.n_words, row.source_first_word) for row in rows] == [
        (200, 200, 0)
    ]
    assert max(seed_counts) < 0.7 * sum(seed_counts), seed_counts


def test_short_line_duplicates_are_not_compared_pairwise(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_filter = partners._strike_unlike

    def counting_filter(search, size, targets, sources, candidate_mask, table):
        comparison_count.add(int(candidate_mask.sum()))
        original_filter(search, size, targets, sources, candidate_mask, table)

    monkeypatch.setattr(partners, "_strike_unlike", counting_filter)
    rng = random.Random(9)
    line = words(rng, 12)
    texts = [[*words(rng, 24), *line, *words(rng, 24)] for _ in range(600)]
    # The synthetic edits leave no run of four unchanged words outside the shared line.
    edited = list(texts[300])[9:59]
    for pos in (2, 6, 10, 14, 27, 31, 35, 39, 43, 47):
        edited[pos] = "CHANGED"
    passages = find_repeated_passages(
        make_documents(spark, [join_words(tokens) for tokens in (*texts, edited)])
    )
    actual = passages.select(
        "doc_id", "source_doc_id", "n_words", "source_first_word"
    ).collect()
    assert list(map(tuple, actual)) == [(600, 300, 50, 9)]
    assert 0 < comparison_count.value < 2 * len(texts)


def test_skips_alignment_for_sources_that_add_no_coverage(spark, monkeypatch):
    alignment_count = spark.sparkContext.accumulator(0)

    def counting_aligner(*args):
        alignment_count.add(1)
        return Aligner(*args)

    monkeypatch.setattr("clickmart.llm.passages.Aligner", counting_aligner)
    rng = random.Random(10)
    texts = [
        join_words(words(rng, 30), ["again"] * 9, words(rng, 30)) for _ in range(100)
    ]
    rows = find_repeated_passages(
        make_documents(spark, [*texts, join_words(["again"] * 120)])
    ).collect()
    assert [(row.source_doc_id, row.first_word, row.n_words) for row in rows] == [
        (100, 50, 70)
    ]
    assert alignment_count.value == 1


def test_results_are_independent_of_partitioning(spark, sample_dir, monkeypatch):
    expected = sorted(queries.repeated_passages(spark, sample_dir).collect())
    monkeypatch.setattr("clickmart.llm.buckets.BUCKET_SEEDS", 2000)
    monkeypatch.setattr("clickmart.llm.buckets.CROWDED_SHARE", 0)
    monkeypatch.setattr("clickmart.llm.passages.SOURCES_PER_BUNDLE", 1)
    assert (
        expected
        and sorted(queries.repeated_passages(spark, sample_dir).collect()) == expected
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_bit_parallel_edit_distance_matches_reference(target, source):
    assert chaining.edit_distance(target, source) == edit_distance(target, source)
