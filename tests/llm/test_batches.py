"""Test that texts are passed to Python in size-limited batches without being split."""

import pyarrow as pa

from foldwise.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    annotate,
    limit_arrow_batch_size,
    iter_text_slices,
)


def test_annotate_limits_batch_size(spark):
    def report_batch_sizes(batches):
        for texts in batches:
            yield ([len(texts)] * len(texts),)

    docs = spark.range(0, 40, 1, 1).selectExpr(
        f"repeat(chr(65 + id), {BATCH_BYTES // 8}) AS text"
    )
    annotated_df = annotate(
        docs, docs.text, "together int", report_batch_sizes, slice_bytes=1 << 30
    )
    assert [row.together for row in annotated_df.drop("text").collect()] == [8] * 40


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1g")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1g"


def test_slices_never_split_a_text():
    texts = pa.array(["", "ab", "cdefghijk", "l", "", "mnop", "q"])
    expected = [["", "ab", "cdefghijk"], ["l"], ["", "mnop"], ["q"]]
    assert [
        text_slice.to_pylist() for text_slice in iter_text_slices(texts, 4)
    ] == expected
    assert not list(iter_text_slices(texts[:0]))
