from collections import Counter

import pytest

import corpus_pipeline
from riskframe.llm.staging import stage
from tests.llm.corpus import EDGE_CASE_ROWS, random_text


@pytest.fixture(scope="module")
def data_dir(table, no_documents, tmp_path_factory):
    """Create a directory with an empty documents table and a benchmark overlapping the long edge-case text near its end."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    no_documents.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_text = " ".join(random_text(2, 200_000).split()[-15:])
    table("item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, awkward, data_dir):
    docs_df, id_counts = awkward, {}
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())
        assert name == "token_shards" or set(map(tuple, docs_df.collect())) <= set(
            EDGE_CASE_ROWS
        )

    assert id_counts["quality_rules"] == Counter(
        [-5, 8, 9, 10, 11, 13, 13, 13, 15, 15, None, None, 2**62]
    )
    assert id_counts["near_dedup"] == id_counts["quality_rules"] - Counter(
        [10, 11, 13, 13, None]
    )
    assert id_counts["decontaminate"] == id_counts["near_dedup"] - Counter([2**62])
    assert (
        id_counts["decontaminate"]
        < id_counts["mix_sources"]
        < id_counts["decontaminate"] + id_counts["decontaminate"]
    )
    assert id_counts["token_shards"] == id_counts["mix_sources"]


def test_handles_empty_input(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
