"""Compare visit chains and match groups with reference implementations. Small chunks force work across tasks."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohort_courier.functions.graphs import CHUNK_ROWS, follow_links, label_components
from cohort_courier.operators.chains import trace_visits
from cohort_courier.operators.groups import find_connected_groups
from tests.support import to_sorted_tuples
from tests.warehouse import make_df

small_ids = st.integers(-3, 25)


def trace_visit_chain(links, visit):
    seen = {visit}
    while links[visit] in links:
        visit = links[visit]
        if visit in seen:
            return None, None, "circular"
        seen.add(visit)
    return visit, len(seen) - 1, "complete" if links[visit] is None else "broken"


def reference_match_groups(edges):
    groups = {
        person: {person} for edge in edges for person in edge if person is not None
    }
    for src, dst in edges:
        if dst is not None and groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@settings(deadline=None, database=None)
@given(st.dictionaries(small_ids, st.none() | small_ids, min_size=1))
def test_follow_links_matches_reference_in_single_chunk(links):
    batch = pa.record_batch(
        {"id": list(links), "link": pa.array(links.values(), pa.int64())}
    )
    for row in pa.Table.from_batches(follow_links(100, iter([batch]))).to_pylist():
        last, steps, _ = trace_visit_chain(links, row["id"])
        assert row["last"] == last and (
            last is None or (row["steps"], row["link"]) == (steps, links[last])
        )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(small_ids, small_ids), min_size=1))
def test_label_components_matches_reference_in_single_chunk(edges):
    (labels,) = label_components(
        100,
        iter([pa.record_batch(list(map(list, zip(*edges))), names=["high", "low"])]),
    )
    assert dict(zip(*labels.to_pydict().values())) == {
        person: min(group) for person, group in reference_match_groups(edges).items()
    }


@pytest.mark.parametrize("chunk_rows", [20, CHUNK_ROWS])
def test_traces_long_branching_broken_and_cyclic_visit_chains(
    spark, as_if_large, chunk_rows
):
    rng = random.Random(5)
    links = {0: None, 1500: 1500, 1501: -1}
    links |= {visit: visit - 1 for visit in range(1, 700)}
    links |= {visit: 700 + (visit + 1) % 64 for visit in range(700, 800)}
    links |= {visit: 350 for visit in range(800, 1300)}
    links |= {visit: rng.randrange(1290, 1510) for visit in range(1300, 1500)}
    rows = [
        (visit, link, 1 if visit < 600 else rng.randrange(40))
        for visit, link in links.items()
    ]
    duplicate_id_rows = [(5, None, 9), (6, 99_999, 9), *rows[:10]]
    columns = "visit_occurrence_id preceding_visit_occurrence_id person_id"
    visits = make_df(spark, "visit_occurrence", columns, *rows, *duplicate_id_rows)
    assert to_sorted_tuples(trace_visits(visits, chunk_rows)) == [
        (visit, *trace_visit_chain(links, visit)) for visit in sorted(links)
    ]


@pytest.mark.parametrize("chunk_rows", [150, CHUNK_ROWS])
def test_finds_connected_groups_in_path_star_and_sparse_graphs(spark, chunk_rows):
    rng = random.Random(7)
    edges = [(person, person + 1) for person in range(400)] + [
        (case, 1000) for case in range(1001, 1400)
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    edges += [(3000, None), (3001, 3001), (5, 4), *edges[:20]]
    cases = {case for case, _ in edges}
    expected = sorted(
        (person, min(group), len(group), len(group & cases))
        for person, group in reference_match_groups(edges).items()
    )
    control_map = make_df(
        spark, "control_map", "case_person_id control_person_id", *edges
    )
    assert to_sorted_tuples(find_connected_groups(control_map, chunk_rows)) == expected
