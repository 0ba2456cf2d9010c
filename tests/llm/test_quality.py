"""Test the quality classifier on synthetic junk and on sites with different label distributions."""

import pytest
from pyspark.sql.functions import col, lit

from loanloom.llm.learning import sample_labels, get_valid_labels
from loanloom.llm.quality import (
    QualitySettings,
    drop_low_quality,
    score_quality,
    parse_host_and_path,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    generate_text,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, quality int"


def generate_junk_text(seed):
    """Generate one of three kinds of synthetic junk text."""
    text = generate_text(seed)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        "buy now " * 60,
    ][seed % 3]


@pytest.mark.usefixtures("at_scale")
def test_drops_unlabelled_junk_and_empty_texts_but_keeps_prose(spark):
    rows = [
        (
            doc_id,
            generate_junk_text(doc_id) if doc_id % 5 == 0 else generate_text(doc_id),
        )
        for doc_id in range(400)
    ]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        *((doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)),
        (None, 0),
        (908, None),
    )
    documents_df = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    filtered_df = drop_low_quality(
        documents_df,
        labels_df,
        col("source"),
        col("lang"),
        QualitySettings(max_examples=200),
    )
    assert filtered_df.dtypes == documents_df.dtypes
    ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert set(ids) & set(range(400)) == {doc_id for doc_id in range(400) if doc_id % 5}
    assert (ids.count(908), ids.count(None), set(ids) & {900, 901, 902}) == (
        3,
        1,
        set(),
    )


def test_site_rates_affect_scores_and_shrink_to_parent_when_sparse(spark):
    # Site -> (number of labelled pages, positive labels per ten pages).
    sites = {
        "good.example/a": (80, 9),
        "good.example/ads": (40, 2),
        "spam.example/a": (60, 1),
        "new.example/a": (1, 0),
    }
    sites |= {f"{name}.example/{path}": (40, 9) for name in "uvw" for path in "ab"} | {
        "spam.example/b": (60, 1)
    }
    pages = [
        (site, int(i % 10 < positives_per_ten))
        for site, (num_pages, positives_per_ten) in sites.items()
        for i in range(num_pages)
    ]
    eval_sites = [*list(sites)[:4], "spam.example/unseen", "unseen.example/a"]
    urls = [
        f"https://{site}/page" for site in [*eval_sites, *(site for site, _ in pages)]
    ]
    documents_df = create_df(
        spark, "doc_id long, url string", *enumerate(urls)
    ).withColumn("text", lit(generate_text(0)))
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        *enumerate((label for _, label in pages), start=len(eval_sites)),
    )
    scores_df = score_quality(
        documents_df, labels_df, *parse_host_and_path("url")
    ).filter(col("doc_id") < len(eval_sites))
    good, ads, spam, new, unseen_path, unseen_host = sorted(scores_df.collect())

    assert (good.kept, ads.kept, spam.kept, unseen_path.kept, unseen_host.kept) == (
        True,
        False,
        False,
        False,
        True,
    )
    assert (
        spam.probability < new.probability < unseen_host.probability < good.probability
    )
    assert unseen_path.path_rate == pytest.approx(unseen_path.host_rate)
    assert unseen_host.host_rate == pytest.approx(
        sum(label for _, label in pages) / len(pages), abs=0.01
    )


def test_probability_defaults_to_half_without_labels_and_passes_threshold(spark):
    scores_df = score_quality(
        create_documents_df(spark, [(1, "text"), (2, None)]),
        create_df(spark, LABEL_SCHEMA),
        *parse_host_and_path(lit(":")),
    )
    assert_rows_equal(
        scores_df.select("doc_id", "probability", "kept"),
        [(1, 0.5, True), (2, 0.0, False)],
    )


def test_sample_is_bounded_and_excludes_conflicting_invalid_and_orphan_labels(spark):
    labels_df = get_valid_labels(
        create_df(
            spark, LABEL_SCHEMA, (1, 1), (1, 1), (2, 0), (2, 1), (3, 7), (4, 0), (-1, 0)
        ),
        "quality",
    )
    documents_df = spark.range(5_000).toDF("doc_id")
    assert_rows_equal(sample_labels(documents_df, labels_df, 10), [(1, 1), (4, 0)])
    assert (
        sample_labels(
            documents_df, documents_df.withColumn("label", lit(1)), 10
        ).count()
        == 10
    )
