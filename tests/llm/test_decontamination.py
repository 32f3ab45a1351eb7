"""Test that decontamination flags edited copies of benchmark items but not unrelated text."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plugtrace.llm import decontamination
from plugtrace.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    DecontaminationConfig,
    detect_contamination,
    drop_contaminated,
    alignment_score_upper_bound,
    smith_waterman,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    plain_words,
    prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    prose(1000 + n, words=size) for n, size in enumerate([40, 40, 40, 60, 14, 5])
]
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(item, passage):
    scores = Counter()
    for i, left in enumerate(item):
        for j, right in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (MATCH if left == right else MISMATCH)
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return max(scores.values(), default=0)


def plain_score(text, items=BENCHMARK_ITEMS):
    """Align ``text`` with every item and return the best normalized score among matches, or 0."""
    scores = [0.0]
    for item in map(plain_words, items):
        raw_score = reference_alignment_score(item, plain_words(text))
        if raw_score >= DecontaminationConfig().points_needed(len(item)):
            scores.append(raw_score / MATCH / len(item))
    return max(scores)


def benchmark(spark, items=tuple(enumerate(BENCHMARK_ITEMS))):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def around(passage, seed=0):
    return f"{prose(seed, words=30)} {passage} {prose(seed + 500, words=30)}"


@settings(max_examples=200, deadline=None)
@given(item=SEQUENCES, passage=SEQUENCES)
def test_smith_waterman_matches_reference(item, passage):
    assert smith_waterman(np.array(item), np.array(passage))[
        0
    ] == reference_alignment_score(item, passage)


@settings(max_examples=200, deadline=None)
@given(item=SEQUENCES, passage=st.lists(st.integers(0, 7), min_size=1, max_size=30))
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert alignment_score_upper_bound(
        np.array(item), np.array(passage)
    ) >= reference_alignment_score(item, passage)


def test_scores_match_brute_force_alignment(spark):
    words = BENCHMARK_ITEMS[1].split()
    leaks = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0].upper().replace(" ", " , "),
        make_near_duplicate(BENCHMARK_ITEMS[0], every=4),
        " ".join(word for n, word in enumerate(words) if n % 6),
        " ".join(word if n % 5 else f"extra {word}" for n, word in enumerate(words)),
        " ".join(words[20:] + words[:20]),
        " ".join(BENCHMARK_ITEMS[3].split()[10:23]),
    ]
    clean_passages = [
        " ".join(words[:7]),
        " ".join(reversed(words)),
        " ".join(BENCHMARK_ITEMS[5].split()[:4]),
        "",
    ]
    texts = [
        around(passage, seed) for seed, passage in enumerate(leaks + clean_passages)
    ]
    actual = sorted(
        detect_contamination(table(spark, texts), benchmark(spark)).collect()
    )
    assert [row.contaminated for row in actual] == [True] * len(leaks) + [False] * len(
        clean_passages
    )
    assert [row.score for row in actual] == pytest.approx(list(map(plain_score, texts)))


def test_detects_item_leaked_into_many_documents(spark):
    prefix = " ".join(BENCHMARK_ITEMS[1].split()[:6])
    texts = [around(BENCHMARK_ITEMS[0] if n % 2 else prefix, n) for n in range(200)] + [
        around(BENCHMARK_ITEMS[1])
    ]
    actual = sorted(
        detect_contamination(table(spark, texts), benchmark(spark)).collect()
    )
    assert [row.item_id for row in actual] == [None, 0] * 100 + [1]


def test_detects_repeated_partial_or_edited_leaks(spark):
    excerpt = " ".join(BENCHMARK_ITEMS[3].split()[10:23])
    half_item = " ".join(BENCHMARK_ITEMS[4].split()[3:11])
    edited_text = around(make_near_duplicate(BENCHMARK_ITEMS[0], every=4))
    texts = [around(passage, n) for passage in (excerpt, half_item) for n in range(40)]
    texts += [edited_text] * 40 + [
        make_near_duplicate(edited_text, every=90, seed=n) for n in range(40)
    ]
    texts += [BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[3], prose(7)]
    actual = sorted(
        detect_contamination(table(spark, texts), benchmark(spark)).collect()
    )
    assert [row.contaminated for row in actual] == [True] * (len(texts) - 1) + [False]
    assert [row.score for row in actual] == pytest.approx(list(map(plain_score, texts)))


@pytest.mark.parametrize("every", [4, 5])
def test_detects_all_edited_variants_of_an_item(spark, every):
    # Synthetic variants of one item, each with different substitutions at the same positions.
    texts = [
        around(make_near_duplicate(BENCHMARK_ITEMS[0], every, seed=every * n), n)
        for n in range(40)
    ]
    actual = sorted(
        detect_contamination(table(spark, texts), benchmark(spark)).collect()
    )
    assert [row.item_id for row in actual] == [0] * 40
    assert [row.score for row in actual] == pytest.approx(list(map(plain_score, texts)))


def test_shared_excerpt_matches_every_item_containing_it(spark):
    shared_excerpt = prose(2000, words=60)
    items = [f"{shared_excerpt} {prose(n, 140, 'oo')}" for n in range(12)]
    texts = [around(shared_excerpt, n) for n in range(11)]
    actual = sorted(
        detect_contamination(
            table(spark, texts), benchmark(spark, enumerate(items))
        ).collect()
    )
    assert actual == [(n, True, 12, 0, 0.3, 30, 90, 0) for n in range(11)]


def test_reports_offsets_of_repeated_leaks_with_isolated_seeds(spark):
    # Synthetic edits that leave only one trigram intact, or two that are far apart.
    words = BENCHMARK_ITEMS[0].split()[:39]
    edit_positions = [range(3, 39, 3), [*range(3, 31, 3), 34, 36]]
    leaks = [
        " ".join("x" if n in positions else word for n, word in enumerate(words))
        for positions in edit_positions
    ]
    texts = [
        f"{prose(n, n)} {prose(99, 150, 'oo')} {leak}"
        for leak in leaks
        for n in range(12)
    ]
    actual = sorted(
        detect_contamination(table(spark, texts), benchmark(spark)).collect()
    )
    assert [row[5:7] for row in actual] == [(150 + n, 189 + n) for n in range(12)] * 2
    assert [row.score for row in actual] == pytest.approx(list(map(plain_score, texts)))


def test_aligns_full_leak_extending_far_from_a_single_seed(spark):
    # Synthetic insertions extend the item to well over twice its length.
    words = BENCHMARK_ITEMS[3].split()
    tail = [f"{'x ' * (1 + n % 2)}{word}" for n, word in enumerate(words[3:])]
    head = [f"{word}{' x' * (1 + n % 2)}" for n, word in enumerate(words[:-3])]
    texts = [around(" ".join(leak)) for leak in (words[:3] + tail, head + words[-3:])]
    actual = sorted(
        detect_contamination(table(spark, texts), benchmark(spark)).collect()
    )
    assert [row.item_id for row in actual] == [3, 3]
    assert [row.score for row in actual] == pytest.approx(list(map(plain_score, texts)))


def test_common_phrases_and_shared_templates_are_not_flagged(spark):
    template = "which of these answers is the best one"
    phrase = " ".join(BENCHMARK_ITEMS[0].split()[5:8])
    items = [
        BENCHMARK_ITEMS[0],
        *(f"{template} {prose(n, 30, 'oo')}" for n in range(12)),
    ]
    texts = [f"a{n} b{n} {phrase} c{n} d{n} {template}" for n in range(60)]
    texts += [" ".join(items[5].split()[:size]) for size in (12, 13)]
    actual = sorted(
        detect_contamination(
            table(spark, texts), benchmark(spark, enumerate(items))
        ).collect()
    )
    assert [row.item_id for row in actual] == [None] * 61 + [5]
    assert [row.score for row in actual] == pytest.approx(
        [plain_score(t, items) for t in texts]
    )


def test_candidate_pair_count_does_not_grow_with_items_sharing_a_phrase(
    spark, monkeypatch
):
    pair_counts = []
    original_align = decontamination._align
    instruction = prose(3000, words=15)

    def count_pairs(pairs_df, config):
        pair_counts.append(pairs_df.count())
        return original_align(pairs_df, config)

    monkeypatch.setattr(decontamination, "_align", count_pairs)
    texts = [
        around(phrase, n) for n in range(50) for phrase in ("which of the", instruction)
    ]
    for num_items in (100, 400):
        questions = [
            f"{prose(n, 9, 'oo')} which of the {prose(-n, 9, 'ru')}"
            for n in range(num_items)
        ]
        items = benchmark(
            spark, enumerate(f"{instruction} {question}" for question in questions)
        )
        actual = sorted(detect_contamination(table(spark, texts), items).collect())
        assert [(row.contaminated, row.shared_words) for row in actual] == [
            (0, 0),
            (0, 15),
        ] * 50
    assert pair_counts == [50, 50]


def test_templated_items_count_as_leaked_only_with_item_specific_words(spark):
    passage = prose(2000, words=60)
    template = "how many {} are left if ten of them are sold to {}"
    template_args = [(f"thing{a}", f"name{b}") for a in range(20) for b in range(20)]
    items = [template.format(*args) for args in template_args]
    items += [f"{passage} {prose(n, 20, 'oo')}" for n in range(20)]
    texts = [items[47], template.format("pears", "Kim"), passage, items[-1]]
    corpus_df = table(spark, map(around, texts))
    benchmark_df = benchmark(spark, enumerate(items))
    actual = [
        row[1:4]
        for row in sorted(detect_contamination(corpus_df, benchmark_df).collect())
    ]
    assert actual == [(True, 1, 47), (False, 0, None), (True, 0, 400), (True, 1, 419)]
    assert [
        row.doc_id for row in drop_contaminated(corpus_df, benchmark_df).collect()
    ] == [1]


def test_rare_seed_search_has_high_recall_on_edited_copies(spark):
    rng = random.Random(0)
    instruction = prose(3000, words=15)
    questions = [
        f"{prose(n, 12, 'oo')} which of the {prose(-n, 15, 'oo')}"
        for n in range(1, 101)
    ]
    copies = [
        " ".join("x" if rng.random() < edit_rate else word for word in question.split())
        for edit_rate in (0.1, 0.2, 0.3, 0.4)
        for question in questions
    ]
    expected_ids = {
        n for n, copy in enumerate(copies) if plain_score(copy, [questions[n % 100]])
    }
    corpus_df = table(
        spark, [f"{instruction * (n % 2)} {copy}" for n, copy in enumerate(copies)]
    )
    items = benchmark(
        spark, enumerate(f"{instruction} {question}" for question in questions)
    )
    detected_ids = {
        row.doc_id
        for row in detect_contamination(corpus_df, items)
        .filter("contaminated")
        .collect()
    }
    assert len(expected_ids) > 300 and len(detected_ids & expected_ids) >= 0.99 * len(
        expected_ids
    )
    exhaustive_df = detect_contamination(
        corpus_df, items, DecontaminationConfig(rare_items=None)
    ).filter("contaminated")
    assert detected_ids <= {row.doc_id for row in exhaustive_df.collect()}


def test_match_offsets_tie_breaking_and_edge_case_rows(spark):
    long_text = f"{prose(1, words=50_000)} {BENCHMARK_ITEMS[2]} {prose(2, words=900)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[2]}"
    items = [
        (9, BENCHMARK_ITEMS[0]),
        (7, BENCHMARK_ITEMS[2]),
        (8, BENCHMARK_ITEMS[2]),
        (1, None),
        (2, "x"),
        (None, BENCHMARK_ITEMS[4]),
    ]
    texts = [long_text, BENCHMARK_ITEMS[4], *EDGE_CASE_TEXTS]
    actual = sorted(
        detect_contamination(table(spark, texts), benchmark(spark, items)).collect()
    )
    assert actual[0] == (0, True, 2, 7, 1.0, 50_000, 50_040, 0)
    assert actual[1] == (1, True, 1, None, 1.0, 0, 14, 0)
    assert actual[2:] == [
        (n, False, 0, None, 0.0, None, None, 0) for n in range(2, len(texts))
    ]


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    clean_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (2, None)]
    rows = [
        *clean_rows,
        (1, around(BENCHMARK_ITEMS[0])),
        (1, around(BENCHMARK_ITEMS[0])),
        (None, around(BENCHMARK_ITEMS[1])),
    ]
    corpus_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    clean_df = drop_contaminated(corpus_df, benchmark(spark))
    assert clean_df.dtypes == corpus_df.dtypes
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean_rows)


def test_empty_tables(spark):
    assert detect_contamination(table(spark, []), benchmark(spark)).collect() == []
    assert (
        not detect_contamination(
            table(spark, [BENCHMARK_ITEMS[0]]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )
