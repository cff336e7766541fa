"""Tests for the attention-based quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import attention
from furrow.llm.passages import extract_passage_features
from furrow.llm.quality import drop_low_quality, score_quality, train_quality_model
from furrow.llm.queries import document_quality
from tests.comparing import collect_sorted
from tests.llm import plain

LABEL_SCHEMA = "doc_id bigint, quality int"

# Synthetic, deliberately corrupted text.
LOW_QUALITY_TEXT = " ".join(["$$$###"] * 64)


def make_clean_passages(rng, num_passages: int) -> list[str]:
    def make_word() -> str:
        return "".join(rng.choices("etaoinsh", k=rng.randint(2, 8)))

    return [" ".join(make_word() for _ in range(64)) for _ in range(num_passages)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(5) | {"score": rng.normal(size=(33, 1))}
    features = rng.normal(size=(7, 5))
    sizes = np.array([1, 4, 2])
    labels = np.array([0, 1, 1])

    def compute_loss(overrides) -> float:
        scores = attention.ForwardPass(weights | overrides, features, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for layer, gradient in (
        attention.ForwardPass(weights, features, sizes).gradients(labels).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({layer: weights[layer] + step}) - compute_loss(
            {layer: weights[layer] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_features_are_independent_of_batching(dice):
    texts = [
        None,
        " ",
        "one",
        f"  {' '.join(make_clean_passages(dice, 2))} x\n",
        "",
        LOW_QUALITY_TEXT,
        None,
    ]
    batched, counts = extract_passage_features(pa.array(texts))
    unbatched = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert counts.tolist() == [1, 1, 1, 3, 1, 1, 1] and np.array_equal(
        batched, np.vstack(unbatched)
    )


def test_attention_detects_single_bad_passage_at_end_of_long_document(spark, dice):
    texts = [
        make_clean_passages(dice, 5)
        + (make_clean_passages(dice, 1) if n % 2 else [LOW_QUALITY_TEXT])
        for n in range(120)
    ]
    docs_df = plain.table(spark, plain.TEXT_SCHEMA, enumerate(map(" ".join, texts)))
    model = train_quality_model(
        docs_df, plain.table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(120)])
    )

    held_out = [
        " ".join(make_clean_passages(dice, 30) + [LOW_QUALITY_TEXT]),
        " ".join(make_clean_passages(dice, 31)),
    ]
    held_out = plain.table(spark, "score bigint, text string", enumerate(held_out))
    bad_doc, good_doc = score_quality(held_out, model).orderBy("score").collect()
    assert bad_doc.score < 0.3 < good_doc.score and np.argmax(bad_doc.attention) == 30
    assert sum(good_doc.attention) == pytest.approx(1)
    assert collect_sorted(drop_low_quality(held_out, model)) == [(1, good_doc.text)]


def test_training_and_scoring_handle_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
        (4, LOW_QUALITY_TEXT),
        (None, "fine"),
    ]
    rows += [(5, "long " * 500_000)]
    docs_df = plain.table(
        spark, f"{plain.TEXT_SCHEMA}, label string", [(*row, "x") for row in rows]
    )
    label_rows = [(1, 0), (2, None), (3, 1), (3, 1), (4, 0), (5, 7), (None, 1), (99, 1)]
    labels_df = plain.table(spark, LABEL_SCHEMA, label_rows)
    scored_df = score_quality(docs_df, train_quality_model(docs_df, labels_df))
    scores = [score for _, score in collect_sorted(scored_df, "doc_id", "score")]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[3]) and scores[1] == pytest.approx(
        scores[2]
    )
    assert scores[3] > 0.5 > scores[5]

    untrained_model = train_quality_model(docs_df.limit(0), labels_df)
    assert set(collect_sorted(score_quality(docs_df, untrained_model), "score")) == {
        (0.5,)
    }
    assert score_quality(docs_df.limit(0), untrained_model).collect() == []


@pytest.mark.parametrize("bound", [{"max_documents": 3}, {"max_passages": 7}])
def test_training_sample_respects_size_limit(spark, dice, monkeypatch, bound):
    monkeypatch.setattr(
        attention, "fit", lambda features, sizes, labels, seed: sizes.tolist()
    )
    docs_df = plain.table(
        spark,
        plain.TEXT_SCHEMA,
        [(n, " ".join(make_clean_passages(dice, 2))) for n in range(20)],
    )
    labels_df = plain.table(spark, LABEL_SCHEMA, [(n, 1) for n in range(20)])
    assert train_quality_model(docs_df, labels_df, **bound) == [2, 2, 2]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    labels = dict(plain.sample(data_root / "sf0.01", "labels", "doc_id", "quality"))
    predictions = document_quality(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    eval_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 50
    )
