import random

import pyarrow as pa
import pytest

from morrowatt.llm import line_dedup
from morrowatt.llm.cuckoo import NUM_BUCKETS, SLOTS_PER_BUCKET, CuckooFilter
from morrowatt.llm.line_dedup import LineIndex, dedup_lines, restore_lines
from morrowatt.llm.queries import shared_line_report
from morrowatt.llm.queries_sql import SHARED_LINE_REPORT
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df


def brute_force_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)

    def drop_duplicate_lines(doc_id, text):
        lines = text.split("\n")
        return "\n".join(
            x
            for x in lines
            if len(normalize(x)) < 10 or first_doc_by_line[normalize(x)] == doc_id
        )

    return [
        (doc_id, text and drop_duplicate_lines(doc_id, text)) for doc_id, text in rows
    ]


def random_keys(count, seed):
    rng = random.Random(seed)
    return pa.chunked_array([[rng.randbytes(16) for _ in range(count)]])


def count_fingerprints(index):
    slot_bytes = b"".join(row.slots for row in index.filters.collect())
    return sum(map(bool, memoryview(slot_bytes).cast("H")))


@pytest.mark.parametrize("load", [0.9, 1.3])
def test_cuckoo_filter_has_no_false_negatives_even_over_capacity(load):
    keys = random_keys(int(load * NUM_BUCKETS * SLOTS_PER_BUCKET), 1)
    cuckoo = CuckooFilter()
    cuckoo.add(keys)
    assert (len(cuckoo.to_bytes()) > 2 * NUM_BUCKETS * SLOTS_PER_BUCKET) == (load > 1)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert (
        cuckoo.contains(keys).all()
        and cuckoo.contains(random_keys(20_000, 2)).sum() < 20
    )
    cuckoo.remove(keys[:5000])
    assert (
        cuckoo.contains(keys[5000:]).all() and cuckoo.contains(keys[:5000]).sum() < 10
    )
    with pytest.raises(KeyError):
        cuckoo.remove(keys[:5000])


@pytest.mark.usefixtures("large_tables")
def test_edge_case_rows_are_deduplicated_and_restored(spark):
    long_text = "\n".join(f"line number {n % 50_000}" for n in range(120_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "123456789\n1234567890\néééééÉéééé\nowned twice\nowned twice",
        "123456789\n\t1234567890\r\néééééééééé\nOWNED TWICE \n\nowned twice\n",
        long_text,
        f"first\n{long_text}\nlast",
        *(f"a footer on a third of all pages\nown line of {n}" for n in range(300)),
    ]
    docs_df = make_documents(spark, texts)
    docs_df = docs_df.union(docs_df.filter("doc_id IN (0, 11, 12)"))
    null_id_df = make_df(spark, "doc_id long, text string", [(None, "the same text")])
    deduped_df = dedup_lines(
        with_conflicting_columns(
            docs_df.union(null_id_df), "key", "line", "dropped", "owner"
        )
    )
    expected = [
        *brute_force_dedup(collect_sorted_tuples(docs_df)),
        (None, "the same text"),
    ]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "key") == [
        (*row, "foreign") for row in expected
    ]
    assert collect_sorted_tuples(
        restore_lines(deduped_df), "doc_id", "text"
    ) == collect_sorted_tuples(docs_df.union(null_id_df))


def test_incremental_inserts_and_deletes_match_full_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 20)
    rng = random.Random(0)
    texts = [
        "\n".join(f"shared line {rng.randrange(120)}" for _ in range(5))
        for _ in range(60)
    ]
    docs_df = make_documents(spark, texts)
    initial_index = LineIndex.build(docs_df.filter("doc_id >= 57"))
    full_index = initial_index.insert(docs_df.filter("doc_id < 59"))
    assert full_index.shards > initial_index.shards
    assert collect_sorted_tuples(full_index.counts) == collect_sorted_tuples(
        LineIndex.build(docs_df).counts
    )

    full_index.delete(docs_df.filter("doc_id % 3 = 0")).save(str(tmp_path / "index"))
    pruned_index = LineIndex.load(spark, str(tmp_path / "index"))
    remaining_df = docs_df.filter("doc_id % 3 != 0")
    assert collect_sorted_tuples(
        pruned_index.deduplicate(remaining_df), "doc_id", "text"
    ) == brute_force_dedup(collect_sorted_tuples(remaining_df))
    assert (
        count_fingerprints(pruned_index)
        == pruned_index.counts.filter("documents > 1").count()
    )
    assert count_fingerprints(pruned_index) < count_fingerprints(full_index)

    restored_index = pruned_index.insert(docs_df)
    assert restored_index.shards == full_index.shards and count_fingerprints(
        restored_index
    ) == count_fingerprints(full_index)
    assert collect_sorted_tuples(
        restored_index.deduplicate(docs_df), "doc_id", "text"
    ) == brute_force_dedup(collect_sorted_tuples(docs_df))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()


def test_shared_line_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        shared_line_report(spark, sample_dir), SHARED_LINE_REPORT, sample_dir
    )
