import zlib

import pyarrow.parquet as pq

import corpus_pipeline
from cohort_release.session import stored
from tests.llm.support import (
    packed_ids,
    generate_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support.tables import (
    make_arrow_table,
    make_df,
    collect_records,
    collect_tuples,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_produces_expected_output(spark):
    long_text = generate_text(1, 3000)
    # The password is a dummy value.
    texts = [
        generate_text(2, 50),
        None,
        "1234",
        long_text,
        long_text.upper(),
        long_text + " more",
        generate_text(3, 20) + " password=made-up-1",
        "",
    ]
    rows = [
        (n, text, "en" if n else None, None, len(text) if text else None)
        for n, text in enumerate(texts)
    ]
    docs = input_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ([0, 3, 4, 5, 6], [0, 4, 5, 6], [0, 4, 6], [0, 4, 6])
    ):
        docs = stored(stage(spark, docs, "unused"), name)
        assert (
            docs.dtypes == input_df.dtypes
            and sorted(row.doc_id for row in collect_records(docs)) == expected_ids
        )

    redacted = generate_text(3, 20) + " [ASSIGN]"
    assert collect_tuples(docs.filter("doc_id = 6").select("text", "n_chars")) == [
        (redacted, len(redacted))
    ]
    chunks = collect_records(corpus_pipeline.STAGES[-1][1](spark, docs, "unused"))
    assert [row.ids_crc32 for row in chunks if row.doc_id == 6] == [
        zlib.crc32(packed_ids([*token_ids(redacted), 0]))
    ]
    assert sum(row.length for row in chunks) == sum(
        len(token_ids(row.text)) + 1 for row in collect_records(docs)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
