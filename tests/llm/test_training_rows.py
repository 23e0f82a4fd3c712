"""Models with hardly anything to learn from, and scans that ran at the same time."""

import pytest

from hotgrid.jobs import run_dir
from hotgrid.llm import language, quality, secret_scan, toxicity

ENGLISH = "the weather was fine and we walked along the river until the evening came "
GERMAN = "das Wetter war schön und wir gingen am Fluss entlang bis es Abend wurde "


def test_a_language_with_long_texts_only_is_learned(spark):
    rows = [(i, ENGLISH[i:], "en") for i in range(20)] + [(100 + i, GERMAN * 400 + str(i), "de") for i in range(3)]
    known = spark.createDataFrame([*rows, (200, "", "de"), (201, None, "fr")], "doc_id bigint, text string, lang string")
    model = language.fit_languages(known)
    assert model.languages == ["de", "en"]
    assert model.predict("wir gingen bis zum Abend")[0] == "de" and model.predict("we walked until the evening")[0] == "en"


@pytest.mark.parametrize("texts, labels", [
    ([], [(1, 0), (2, 1)]),  # all labelled documents are gone
    ([(1, ENGLISH)], [(1, 0), (2, 1)]),  # one class is left
    ([(1, None), (2, None)], [(1, 0), (2, 1)]),
    ([(1, ENGLISH)], []),
])
def test_no_model_without_both_classes(spark, texts, labels):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = spark.createDataFrame([(i, label, label) for i, label in labels], "doc_id bigint, quality int, toxic int")
    assert quality.fit_quality(docs, found) is None and toxicity.fit_toxicity(docs, found) is None
    assert toxicity.score_toxicity(docs, None).where("score != 0").count() == 0


def test_copies_of_one_text_in_both_classes_teach_nothing(spark):
    docs = spark.createDataFrame([(i, ENGLISH) for i in range(6)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id bigint, toxic int")
    assert toxicity.fit_toxicity(docs, labels) is None


def test_blobs_added_twice_and_taken_column_names(spark):
    # The credential is made up for this test.
    rows = [(1, "password = abcdefgh12345 and more", "x", "y"), (2, "nothing", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, blob string, spans string")
    ledger = run_dir(spark, "test-ledger")
    secret_scan.scan_versions(docs, ledger)
    spark.read.parquet(ledger).checkpoint().write.mode("append").parquet(ledger)  # as another scan at the same time would
    assert secret_scan.find_secrets(docs, ledger).count() == 2
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(docs, ledger).collect()}
    assert len(masked) == 2 and "abcdefgh" not in masked[1].text and masked[2].text == "nothing"
    assert masked[1].blob == "x" and masked[1].spans == "y"
