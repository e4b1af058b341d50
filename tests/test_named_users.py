"""Tests for fitting models once and reusing them to generate recommendations for any table of users."""

import pytest

from shelfrank.cli import main
from shelfrank.operators.candidates import generate_candidates, build_candidate_pool
from shelfrank.operators.content import build_product_index
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.rerank import (
    SCORE_COLUMNS,
    top_n_per_request,
    build_nearest_neighbour_signal,
    score_requests,
)
from shelfrank.plans.stages import compute_fingerprint
from shelfrank.queries import candidates, hybrid
from shelfrank.queries.dataset import Dataset
from shelfrank.sources.store import Store
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def output(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("named")
    paths = [
        f"{awkward_dir}/{name}.parquet"
        for name in ("reviews", "rec_requests", "token_vectors")
    ]
    main(
        [
            "named-users",
            paths[0],
            str(output_dir),
            "--users",
            paths[1],
            "--vocabulary",
            paths[2],
        ]
    )
    return output_dir


@pytest.fixture(scope="module")
def lists(spark, awkward_dir):
    return hybrid.named_users_recommend_job(spark, awkward_dir)


def test_hybrid_recommendations_match_reranked_candidates(
    spark, awkward_dir, output, lists
):
    data = Dataset(spark, awkward_dir)
    store = Store(spark, str(output))
    candidates_df = generate_candidates(
        data.reviews,
        build_candidate_pool(data.catalogue),
        audience=data.requesting_users,
    )
    requests = candidates_df.join(
        candidates.anchor_products(spark, awkward_dir), "user_id"
    ).selectExpr(
        "user_id AS request_id",
        "user_id",
        "anchor_product_id AS target_product_id",
        "candidate_ids AS candidates",
        "10 AS top_n",
    )
    content_signal = build_nearest_neighbour_signal(
        build_product_index(store.read("product_vectors")), requests
    )
    scored = score_requests(
        requests,
        data.catalogue,
        content_signal,
        RatingModel.from_tables(store.read).score,
    )
    renames = {"target_product_id": "anchor_product_id", "n_listed": "n_candidates"}
    columns = ["user_id", "rank", "product_id", *SCORE_COLUMNS, *renames.values()]
    expected = (
        top_n_per_request(scored).withColumnsRenamed(renames).select(*columns).toArrow()
    )
    assert_same_rows(
        lists.filter("method = 'hybrid' AND neighbour_ids IS NULL").select(*columns),
        expected,
    )


def test_answer_command_returns_same_recommendations_without_refitting(
    spark, output, lists, tmp_path
):
    user = (
        lists.filter("method = 'collaborative' AND user_id RLIKE '^u[0-9]+$'")
        .first()
        .user_id
    )
    (tmp_path / "users.csv").write_text(f'user_id,note\n{user},a\n{user},b\n"",c\n')
    initial_store = Store(spark, str(output))
    main(["answer", str(tmp_path / "users.csv"), str(output)])
    store = Store(spark, str(output))
    assert [
        name
        for name in store.names()
        if store.folders(name) != initial_store.folders(name)
    ] == ["recommendations", "report"]
    assert_same_rows(
        store.read("recommendations"), lists.filter(lists.user_id == user).toArrow()
    )
    report = "".join(
        file.read_text(encoding="utf-8") for file in (output / "report").rglob("*.txt")
    )
    assert report.startswith(f"User: {user}\n") and report.count("User: ") == 1


def test_fingerprint_requires_encoder_model_id():
    with pytest.raises(ValueError, match="model_id"):
        compute_fingerprint(lambda: None)
