"""Test the effect of each corpus pipeline stage. The toxic phrase and email address are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import corpus_pipeline
from firmlake.storage.scratch import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_applies_its_rules_and_keeps_clean_documents(spark, tmp_path):
    texts = {
        doc_id: f"{generate_text(doc_id, 60)}\nSubscribe to our newsletter"
        for doc_id in range(200)
    }
    toxic_ids = set(range(0, 200, 4))
    texts |= {doc_id: f"You grumblefoot {texts[doc_id]}" for doc_id in toxic_ids}
    texts |= {
        200: texts[1],
        201: f"{generate_text(2, 60)} more",
        202: f"{generate_text(202, 50_000)} jo@example.com",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (doc_id, text, None, "web", None, "a", "b", "c")
        for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, generate_text(400, 30), None, None, None, "a", "b", "c")]
    labels = [(doc_id, None, int(doc_id in toxic_ids)) for doc_id in range(150)]
    make_df(
        spark, [*labels, labels[0], (None, 1, 1), (151, 1, None)], LABEL_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")

    docs_df = make_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, kept string, score string, class_id string"
    )
    rows_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        rows_by_stage[name] = docs_df.collect()

    ids = {name: {row.doc_id for row in rows} for name, rows in rows_by_stage.items()}
    assert ids["quality"] == {*range(203), None}
    assert ids["toxicity"] == ids["quality"] - toxic_ids
    assert (
        ids["near_duplicates"]
        == ids["personal_data"]
        == ids["packing"]
        == ids["toxicity"] - {200, 201}
    )
    assert len(rows_by_stage["personal_data"]) == len(ids["personal_data"])
    for row in rows_by_stage["personal_data"]:
        assert "Subscribe" not in row.text
        assert "jo@example.com" not in row.text
        assert row[4:] == (len(row.text), "a", "b", "c")


def test_deduplication_keeps_one_intact_copy_of_each_popular_article(spark, tmp_path):
    articles = {
        26: f"{generate_text(1, 90)}\n{generate_text(2, 90)}",
        1_000: f"{generate_text(3, 90)}\n{generate_text(4, 90)}",
    }
    texts = [
        f"{article}\nViews: {view}"
        for copies, article in articles.items()
        for view in range(copies)
    ]
    unique_texts = [generate_text(seed, 40) for seed in range(100, 130)]
    rows = [
        (doc_id, f"Home About Contact\n{text}", None, "web", None)
        for doc_id, text in enumerate(texts + unique_texts)
    ]
    cleaned_df = stage(
        corpus_pipeline.clean(
            spark, make_df(spark, rows, DOCUMENT_SCHEMA), str(tmp_path)
        )
    )
    deduplicated = [
        row.text
        for row in corpus_pipeline.deduplicate(
            spark, cleaned_df, str(tmp_path)
        ).collect()
    ]
    assert sorted(deduplicated) == sorted(
        [*unique_texts, *(f"{article}\nViews: 0" for article in articles.values())]
    )


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by unregistering each new shuffle's output once. Yields the affected shuffle IDs."""
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    lost_ids = set()
    tracker = context.env().mapOutputTracker()
    baseline_id = context.newShuffleId()

    def unregister_shuffle_outputs():
        while not stop_event.wait(0.005):
            for shuffle_id in (
                set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))
                - lost_ids
            ):
                if shuffle_id > baseline_id and tracker.getNumAvailableOutputs(
                    shuffle_id
                ):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(unregister_shuffle_outputs)
        try:
            yield lost_ids
        finally:
            stop_event.set()
    future.result()


def test_lost_shuffle_output_does_not_change_results(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    with losing_shuffles(spark) as lost_ids:
        recovered_rows = corpus_pipeline.run(spark, input_dir).collect()
    assert len(lost_ids) > 20
    assert (
        sorted(recovered_rows)
        == sorted(corpus_pipeline.run(spark, input_dir).collect())
        != []
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
