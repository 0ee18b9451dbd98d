import inspect

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from marketlake.llm import queries
from marketlake.llm.bpe import Codec, resolve_tokenizer_path
from marketlake.llm.sanitize import Policy
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    sort_rows,
    documents,
    generate_text,
    write_corpus,
)
from tests.llm.test_sanitize import reference_sanitize
from tests.support import selected_cases, run_cases_concurrently

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
} | {"pipeline": corpus_pipeline.run}


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_docs = {n: generate_text(n, 90) for n in range(100)}
    low_quality_docs = {
        n: generate_text(n, 90).replace(" ", " | ") for n in range(100, 108)
    }
    pii_doc_body = " ".join([generate_text(204, 90), *SYLLABLES])
    injected_docs = {
        200: "too short",
        201: clean_docs[1],
        202: f"{clean_docs[2].splitlines()[0]}!\n{generate_text(202, 60)}",
        203: clean_docs[3].replace("\n", " ").replace(" ", "  "),
        # The name and email address are synthetic.
        204: f"{pii_doc_body} Zyxwell ann@example.org",
    }
    labels = [(n, int(n in clean_docs), 0) for n in range(0, 108, 2)]
    data_dir = write_corpus(
        tmp_path, list((clean_docs | low_quality_docs | injected_docs).items()), labels
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    def read_stage_output(stage):
        return spark.read.parquet(f"{data_dir}/out/{stage}")

    def read_doc_ids(stage):
        return {row.doc_id for row in read_stage_output(stage).collect()}

    assert read_doc_ids("quality_rules") == {*clean_docs, 201, 202, 203, 204}
    assert read_doc_ids("line_dedup") == {*clean_docs, 202, 203, 204}
    assert read_doc_ids("simhash_near_dedup") == {*clean_docs, 202, 204}
    expected_docs = clean_docs | {202: generate_text(202, 60)}
    expected_docs[204] = reference_sanitize(
        [*expected_docs.values(), injected_docs[204].lower()], Policy()
    )[-1]
    assert expected_docs[204].endswith(" ".join([*SYLLABLES, "[TERM] [EMAIL]"]))
    assert sort_rows(read_stage_output("pii").collect()) == sort_rows(
        (n, t, None, "a", len(t)) for n, t in expected_docs.items()
    )

    codec = Codec.compile(spark, resolve_tokenizer_path(queries.TOKENIZER))
    expected_df = read_stage_output("pii").select(
        "doc_id", concat(codec.encode("text"), lit(bytes(4)))
    )
    assert sort_rows(pieces_df.select("doc_id", "ids").collect()) == sort_rows(
        expected_df.collect()
    )


IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
EXPECTED_RETAINED_IDS = {
    "quality_rules": [7, 10, 10, -(2**63), 2**63 - 1, None],
    "line_dedup": IDS,
    "simhash_near_dedup": set(IDS) - {2, 3},
    "pii": IDS,
    "best_fit_packing": IDS,
}


@pytest.fixture(scope="module")
def after_odd_rows(request, spark, tmp_path_factory):
    def run_stage(name):
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, EDGE_CASE_ROWS), data_dir
        )
        return result_df.dtypes, result_df.collect()

    data_dir = write_corpus(tmp_path_factory.mktemp("unlabelled"), [])
    return run_cases_concurrently(run_stage, selected_cases(request))


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, after_odd_rows, name
):
    dtypes, rows = after_odd_rows[name,].result()
    if name == "best_fit_packing":
        rows = [row for row in rows if row.piece == 0]
    else:
        assert dtypes == documents(spark, []).dtypes
    assert sort_rows([row.doc_id] for row in rows) == sort_rows(
        [n] for n in EXPECTED_RETAINED_IDS[name]
    )


@pytest.fixture(scope="module")
def from_nothing(request, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("nothing"), [])
    embeddings_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    cases = selected_cases(request)[::-1]
    return run_cases_concurrently(
        lambda name: QUERIES[name](spark, data_dir).collect(), cases
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_empty_results(from_nothing, name):
    assert from_nothing[name,].result() == []
