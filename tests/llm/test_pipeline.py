from collections import Counter
from itertools import accumulate

import corpus_pipeline
from shiplag.llm import queries
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir


def run_stages(spark, docs_df, input_dir, tmp_path):
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_dfs.append(docs_df)
    return stage_dfs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    input_dir = data_dir("sf0.001")
    rows = queries.read_table(spark, input_dir, "documents").drop("n_chars").collect()
    benchmark_item = max(
        queries.read_table(spark, input_dir, "benchmark").collect(),
        key=lambda item: len(item.text),
    )
    injected_rows = [
        (800, rows[1].text.upper()),
        (801, benchmark_item.text),
        (802, "12345 !!!"),
        *make_edge_case_texts(),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, *injected_rows]))

    *stage_dfs, tokens_df = run_stages(spark, docs_df, input_dir, tmp_path)

    assert all(df.columns == docs_df.columns for df in stage_dfs)
    identified, deduped, decontaminated, mixed = [
        df.select("doc_id", "text", "n_chars").collect() for df in stage_dfs
    ]
    identified_ids, deduped_ids, decontaminated_ids = [
        {row.doc_id for row in output}
        for output in (identified, deduped, decontaminated)
    ]
    assert len(identified_ids & {row.doc_id for row in rows}) >= 0.98 * len(rows)
    assert not {802, 900, 901, 902} & identified_ids
    assert 800 in identified_ids - deduped_ids and rows[1].doc_id in deduped_ids
    assert 801 in deduped_ids - decontaminated_ids and len(decontaminated) > 0.9 * len(
        deduped
    )

    copy_counts = Counter(row.doc_id for row in mixed if row.doc_id != 904)
    assert set(copy_counts) < decontaminated_ids and 1 < max(copy_counts.values()) <= 3
    assert all(row.n_chars == len(row.text) for row in mixed)
    words_before, words_after = [
        sum(len(split_words(row.text)) for row in output)
        for output in (decontaminated, mixed)
    ]
    assert abs(words_after - words_before) <= 11

    expected = Counter((row.doc_id, len(library_ids(row.text)) + 1) for row in mixed)
    assert (
        Counter(map(tuple, tokens_df.select("doc_id", "n_tokens").collect()))
        == expected
    )


def test_empty_input_passes_through_every_stage(spark, tmp_path):
    stage_dfs = run_stages(spark, documents(spark, []), data_dir("sf0.001"), tmp_path)
    assert [df.count() for df in stage_dfs] == [0] * 5


def test_language_filter_on_unlabelled_input_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, [(1, "words"), (2, "42"), (3, None)]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_end_to_end_run_produces_contiguous_token_stream(spark):
    records = corpus_pipeline.run(spark, data_dir("sf0.001")).orderBy("start").collect()
    assert len(records) > 100
    assert [record.start for record in records[1:]] == list(
        accumulate(record.n_tokens for record in records[:-1])
    )
