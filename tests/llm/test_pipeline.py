"""End-to-end pipeline tests. The corpus, including its toxic text and credential, is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsekeep.llm.queries import TARGET_WEIGHTS
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    add_toxic_words,
    generate_prose,
)

LANGUAGES = ["en"] * 4 + ["de", "fr", "es"]
CLEAN_DOC_IDS = [n for n in range(700) if n % 10]
NEAR_COPY, CONTAMINATED, QUOTING, LEAKING, COPY_OF_TOXIC = range(1_001, 1_006)


def write_input_folder(spark, folder, document_rows, label_rows, benchmark_rows):
    lang = F.get(F.lit(LANGUAGES), (F.col("doc_id") % 7).cast("int"))
    docs_df = make_documents_df(
        spark,
        document_rows,
        "score",
        "predicted",
        "kept",
        "row",
        "n_hit",
        "redacted",
        "label",
    )
    docs_df = docs_df.withColumns(
        {"lang": lang, "n_chars": F.length("text").cast("bigint")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = make_df(
        spark, label_rows, "doc_id bigint, quality bigint, toxic bigint"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    make_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input documents and the output of each pipeline stage, keyed by name."""
    rng = random.Random(1)
    texts = {n: generate_prose(rng, 100, LANGUAGES[n % 7]) for n in range(700)}
    benchmark_text = generate_prose(rng, 20)
    texts |= {
        NEAR_COPY: apply_random_edits(rng, texts[1], 1),
        CONTAMINATED: f"{generate_prose(rng, 50)} {benchmark_text}",
        QUOTING: f"{generate_prose(rng, 100_000)} <{benchmark_text}>",
        LEAKING: f"{generate_prose(rng, 50)} password=x8f2k1m9q4z7",
        COPY_OF_TOXIC: texts[690],
    }
    texts |= {n: add_toxic_words(rng, texts[n]) for n in range(0, 700, 10)}
    label_rows = [(n, 1, int(n % 10 == 0)) for n in range(500)]
    rows = [*texts.items(), *EDGE_CASE_ROWS]
    folder = write_input_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        label_rows,
        [(1, benchmark_text)],
    )
    results = {
        "documents": (docs_df := spark.read.parquet(f"{folder}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{folder}/{name}")
    return results


def get_changed_ids(outputs, previous_stage, stage):
    """Return the IDs of the rows that a stage dropped or modified."""
    assert outputs[stage].schema == outputs[previous_stage].schema
    return [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            outputs[previous_stage].exceptAll(outputs[stage]), "doc_id"
        )
    ]


def test_each_stage_changes_only_expected_rows(outputs):
    assert get_changed_ids(outputs, "documents", "toxicity") == list(range(0, 700, 10))
    assert get_changed_ids(outputs, "toxicity", "near_duplicates") == [
        NEAR_COPY,
        9004,
        9005,
    ]
    assert get_changed_ids(outputs, "near_duplicates", "decontamination") == [
        CONTAMINATED,
        QUOTING,
    ]
    assert get_changed_ids(outputs, "decontamination", "secrets") == [LEAKING]


def test_edited_documents_are_retained_with_updated_length(outputs):
    rows_by_id = {row.doc_id: row for row in outputs["secrets"].collect()}
    assert rows_by_id[QUOTING].text.endswith((" <>", " <.>"))
    assert rows_by_id[LEAKING].text.endswith(" password=[REDACTED]")
    assert CONTAMINATED not in rows_by_id and {COPY_OF_TOXIC, *CLEAN_DOC_IDS} <= set(
        rows_by_id
    )
    assert all(
        row.n_chars == len(row.text)
        for row in rows_by_id.values()
        if row.text is not None
    )


def test_mixing_upsamples_and_downsamples_documents(outputs):
    mixed_df = outputs["mixing"]
    assert (
        mixed_df.groupBy("doc_id", "copies").count().filter("count != copies").isEmpty()
    )
    rates = dict(
        mixed_df.filter("doc_id < 700").groupBy("lang").agg(F.avg("rate")).collect()
    )
    assert all((rates[lang] < 1) == (lang == "en") for lang in TARGET_WEIGHTS)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_input_folder(spark, tmp_path, [], [], [])
    )
    assert result_df.isEmpty() and {"doc_id", "text", "copy_no"} <= set(
        result_df.columns
    )
