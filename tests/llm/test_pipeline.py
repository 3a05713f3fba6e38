import random
from pathlib import Path

import pytest

import corpus_pipeline
from docketflow.llm.bpe import Vocabulary
from docketflow.llm.tables import SCHEMAS, read_corpus
from tests.llm.corpora import random_sentences


def write_corpus(spark, folder, texts, labels):
    docs = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    for name, rows in (("documents", docs), ("labels", labels)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out_dir):
    # The texts, junk content and email address are synthetic.
    rng = random.Random(1)
    texts = {n: "\n".join(random_sentences(rng, 8)) for n in range(60)}
    texts |= {n: texts[n].replace(" ", "### ") for n in range(40, 60)}
    single_line = " ".join(random_sentences(rng, 60))
    texts |= {100: texts[0], 101: single_line, 102: f"{single_line} More."}
    texts[103] = " ".join([*random_sentences(rng, 12), "Mail ann@example.org now."])
    rows = [*texts.items(), (1, texts[1])]
    folder = write_corpus(
        spark, tmp_path, rows, [(n, int(n < 40), 0) for n in range(55)]
    )

    batches = corpus_pipeline.run(spark, folder, out_dir)

    remaining_ids, dropped_ids = set(texts), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs = spark.read.parquet(f"{out_dir}/{name}.parquet").drop("commit")
        assert docs.dtypes == spark.createDataFrame([], SCHEMAS["documents"]).dtypes
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_ids.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_ids == [set(range(40, 60)), {100}, {102}, set()]
    redacted = rows_by_id.pop(103)
    assert redacted.text.endswith("Mail [EMAIL] now.") and redacted.n_chars == len(
        redacted.text
    )
    assert all(row.text == texts[doc_id] for doc_id, row in rows_by_id.items())
    assert sorted(row.doc_id for row in batches.collect()) == sorted(remaining_ids)
    (token_ids,) = Vocabulary().encode([redacted.text.encode()]).to_pylist()
    sequence = batches.filter("doc_id = 103").first()
    assert sequence.input_ids[: sum(sequence.attention_mask)] == token_ids


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, out_dir, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def run(_, docs, __):
            started_stages.append(name)
            return (
                docs.filter("raise_error('made-up crash') IS NULL")
                if name in failing_stages
                else docs
            )

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    folder = write_corpus(spark, tmp_path, [(1, "text")], [])
    with pytest.raises(Exception, match="made-up crash"):
        corpus_pipeline.run(spark, folder, out_dir)
    assert Path(out_dir, "second.parquet").exists()
    failing_stages.clear()
    for _ in range(2):
        assert corpus_pipeline.run(spark, folder, out_dir).count() == 1
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "other", [], []), out_dir
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_long_text_duplicate_ids_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    long_text = "\n".join(random_sentences(random.Random(2), 10_000))
    texts = [(1, "Another text."), (1, "One text."), (2, long_text)]
    folder = write_corpus(spark, tmp_path, texts, [])
    colliding_columns = [
        "quality",
        "removed_chunks",
        "fingerprint",
        "personal_spans",
        "token_ids",
        "key",
    ]
    docs = read_corpus(spark, folder).selectExpr(
        "*", *(f"7 AS {column}" for column in colliding_columns)
    )
    result = stage(spark, docs, folder)
    if name == "packing":
        token_counts = dict(result.groupBy("doc_id").sum("n_tokens").collect())
        assert token_counts == {
            1: 6,
            2: len(Vocabulary().encode([long_text.encode()])[0]),
        }
    else:
        assert result.columns == corpus_pipeline.COLUMNS
        expected = texts[::2] if name == "simhash_near_dedup" else texts
        assert sorted(row[:2] for row in result.collect()) == expected


def test_null_rows_pass_through(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, [(None, None), (1, None), (2, "")], [(None,) * 3]
    )
    batches = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    assert [(row.doc_id, row.batch_id) for row in batches] == [(None, None), (1, None)]


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
