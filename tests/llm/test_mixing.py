"""Tests for sampling targets, entropy balancing and rounding sampling rates to copy counts."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from airgauge.llm import mixing, queries
from airgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_corpus
from tests.support import assert_same_table, make_df, collect_sorted_rows

SIZED_DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, size bigint, quality double"
)


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    choices = (["a", "a", "b", None], ["en", "en", "de"], range(200), [0.5, 1.0, 2.0])
    return make_df(
        spark,
        SIZED_DOCUMENTS_SCHEMA,
        [(doc_id, *map(rng.choice, choices)) for doc_id in range(9000)],
    )


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 900, "b": 90, "c": 10, None: 0}
    weights = {"a": 1, "b": 1, "c": 2, None: 3}
    assert mixing.compute_capped_targets(sizes, weights, 3) == {
        "a": 700,
        "b": 270,
        "c": 30,
        None: 0,
    }


def test_rates_meet_two_marginal_targets_with_bounded_rounding_error(sized):
    targets = {
        "source": {"a": 1e5, "b": 5e5, None: 2e5},
        "lang": {"en": 4.4e5, "de": 3.6e5},
    }
    mixed_pdf = (
        mixing.solve_sampling_plan(sized, targets, base_rate="quality")
        .with_copies(sized)
        .toPandas()
    )
    mixed_pdf = mixed_pdf.assign(
        due=mixed_pdf["size"] * mixed_pdf.rate,
        taken=mixed_pdf["size"] * mixed_pdf.copies,
    )

    # Cross-check with iterative proportional fitting, which converges to the same optimum.
    multipliers = np.ones(len(mixed_pdf))
    constraints = [
        (mixed_pdf[column].isin([value]).to_numpy(), target)
        for column, column_targets in targets.items()
        for value, target in column_targets.items()
    ]
    size = mixed_pdf["size"].to_numpy()
    quality = mixed_pdf.quality.to_numpy()
    for mask, target in constraints * 300:
        multipliers[mask] *= (
            target / (size * np.minimum(quality * multipliers, 3))[mask].sum()
        )
    assert mixed_pdf.rate.to_numpy() == pytest.approx(
        np.minimum(quality * multipliers, 3), rel=1e-6
    )

    assert (
        mixed_pdf.rate.max() == 3 and (abs(mixed_pdf.copies - mixed_pdf.rate) < 1).all()
    )
    cell_totals = mixed_pdf.groupby(["source", "lang"], dropna=False)[
        ["due", "taken"]
    ].sum()
    assert (abs(cell_totals.due - cell_totals.taken) <= 100).all()
    quality_totals = mixed_pdf.groupby("quality")[["due", "taken"]].sum()
    assert quality_totals.taken.to_numpy() == pytest.approx(
        quality_totals.due.to_numpy(), rel=0.05
    )


@pytest.mark.parametrize("bins", [3, mixing.DRAW_BINS])
def test_copy_counts_match_pareto_sampling_per_source(sized, monkeypatch, bins):
    def compute_sort_key(row):
        hash_value = xxh64_intdigest(
            row.doc_id.to_bytes(8, "little"), xxh64_intdigest(b"mix", 42)
        )
        uniform = ((hash_value >> 12) + 0.5) / 2**52
        fraction = row.rate % 1
        return uniform / (1 - uniform) * (1 - fraction) / fraction

    monkeypatch.setattr(mixing, "DRAW_BINS", bins)
    targets = {"a": 1e5, "b": 5e5, None: 2e5}
    sampling_plan = mixing.solve_sampling_plan(
        sized, {"source": targets}, base_rate="quality"
    )
    rows = sampling_plan.with_copies(sized).collect()
    expected = {row.doc_id: int(row.rate) for row in rows}
    for source in targets:
        candidates = sorted(
            (row for row in rows if row.source == source and row.rate % 1),
            key=compute_sort_key,
        )
        remaining_budget = sum(row.rate % 1 * row.size for row in candidates)
        for row in candidates:
            expected[row.doc_id] += row.size / 2 <= remaining_budget
            remaining_budget -= row.size
    assert {row.doc_id: row.copies for row in rows} == expected


def test_sampling_is_partition_independent_and_drops_zero_target_sources(sized):
    targets = {"source": {"a": 0, "b": 3e5}}
    sample_df, repartitioned_sample_df = (
        mixing.solve_sampling_plan(df, targets).sample(df)
        for df in (sized, sized.repartition(5))
    )
    assert_same_table(sample_df, repartitioned_sample_df)
    assert sample_df.where("source = 'a'").isEmpty()
    assert_same_table(sample_df.where("source IS NULL"), sized.where("source IS NULL"))


def test_rejects_infeasible_targets_and_too_many_cells(sized, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PASSES", 8)
    with pytest.raises(ValueError, match="copies"):
        mixing.solve_sampling_plan(sized, {"source": {"a": 1e9}})
    monkeypatch.setattr(mixing, "MAX_CELLS", 2)
    with pytest.raises(ValueError, match="cells"):
        mixing.sum_sizes_by(sized, "source")


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_corpus(spark)
    sampling_plan, sized_df = queries.plan_source_mix(docs_df)
    assert collect_sorted_rows(
        sized_df.select("source", "source_size", "target").distinct()
    ) == [
        (None, 0, 0),
        ("", 3, 9),
        ("books", 60_000, 59_094),
        ("web", 450, 1350),
    ]
    upsampled_rows = [row for row in EDGE_CASE_ROWS if row[3] in ("", "web")] * 3
    assert_same_table(
        sampling_plan.sample(docs_df),
        make_edge_case_corpus(spark, [EDGE_CASE_ROWS[3], *upsampled_rows]),
    )

    empty_df = make_edge_case_corpus(spark, [])
    assert queries.plan_source_mix(empty_df)[0].sample(empty_df).isEmpty()


def test_query_samples_each_source_within_half_a_document_of_target(spark, data_dir):
    mixed_pdf = queries.source_mix(spark, data_dir).toPandas().sort_values("doc_id")
    doc_rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert mixed_pdf["size"].tolist() == [
        len(text.encode().split()) for _, text in doc_rows
    ]
    assert (mixed_pdf.taken <= 3 * mixed_pdf["size"]).all()

    by_source = mixed_pdf.groupby("source")
    weights = np.resize([1, 2, 3], by_source.ngroups)
    assert by_source.target.first().tolist() == pytest.approx(
        weights / weights.sum() * mixed_pdf["size"].sum()
    )
    assert (
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    ).all()
