"""End-to-end pipeline tests on documents with injected cases. Texts and credentials are fake."""

import pytest

import corpus_pipeline
from civiclake.llm.pieces import decode_documents
from civiclake.session import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(300)]
CLEAN_DOCS += [(None, generate_text(300, 60)), (301, generate_text(301, 30_000))]
LOW_QUALITY_DOCS = [
    (1000 + n, generate_text(1000 + n, 60).replace(" ", " | ")) for n in range(20)
]
INJECTED_DOCS = [
    CLEAN_DOCS[0],
    (2001, CLEAN_DOCS[1][1].upper()),
    (2002, f"{CLEAN_DOCS[2][1]} edited"),
    (2003, f"{generate_text(2003, 60)} {BENCHMARK_ITEM.replace(' ', ', ', 3)}x"),
    (2004, f"{generate_text(2004, 60)} password: made-up-for-the-test"),
    (2005, "again and again " * 30),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:10]
    ]
    tables = {
        "documents": documents(
            spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
        ),
        "labels": create_small_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_drops_or_redacts_injected_docs_and_encodes_clean_docs_unchanged(
    spark, data_dir, piece_model
):
    decoded_df = decode_documents(corpus_pipeline.run(spark, data_dir), piece_model)
    redacted_row = (2004, f"{generate_text(2004, 60)} password: [REDACTED]")
    assert sort_rows(decoded_df["doc_id", "text"].collect()) == sort_rows(
        [*CLEAN_DOCS, redacted_row]
    )


@pytest.mark.usefixtures("piece_model")
@pytest.mark.parametrize(
    ("place", "lost"), list(enumerate([len(EDGE_CASE_ROWS), 1, 0, 0, 0]))
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, place, lost):
    name, stage = corpus_pipeline.STAGES[place]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    rows = stage(spark, docs_df, data_dir).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) - lost
    empty_df = stage(spark, documents(spark, []), data_dir)
    assert empty_df.collect() == []
    if name != "piece_encoding":
        assert empty_df.dtypes == docs_df.dtypes and set(rows) <= set(docs_df.collect())
