"""Command-line interface. Run with ``python -m shelfrank <job> ...`` or through ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import astuple
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.operators.cleaning import MissingColumnsError, require_columns
from shelfrank.operators.collaborative import N_FACTORS
from shelfrank.operators.embedding import OnnxEncoder, TextEncoder
from shelfrank.operators.hybrid import HybridOptions
from shelfrank.operators.rating_model import RatingModel, RatingScale
from shelfrank.operators.rerank import BlendWeights
from shelfrank.operators.training import TrainingOptions
from shelfrank.plans import (
    collaborative,
    content,
    hybrid,
    named_users,
    prepare,
    rating,
    upkeep,
)
from shelfrank.queries.dataset import VECTOR_SIZE, Dataset
from shelfrank.queries.listing import all_queries
from shelfrank.session import build_session
from shelfrank.sources.files import require_path
from shelfrank.sources.inputs import read_reviews, read_table, stream_table
from shelfrank.sources.store import Store
from shelfrank.streaming import aggregates, ingest, requests, training

_REVIEWS_HELP = "reviews: CSV, Parquet, a job's output or table:NAME"
_USERS_HELP = "a table with a column user_id, as CSV, Parquet or table:NAME"
_TABLES_HELP = "a folder of input tables"
_REVIEW_STREAMS = {
    "reviews": ingest.start_review_ingest,
    "catalogue": aggregates.start_catalogue,
    "users": aggregates.start_user_state,
    "daily-ratings": aggregates.start_daily_ratings,
}
_MODEL_STREAMS = {
    "model-error": aggregates.start_model_error,
    "training": training.start_online_training,
}


def _load_encoder(spark: SparkSession, args: Namespace) -> TextEncoder:
    if args.transformer:
        return OnnxEncoder(*args.transformer)
    return spark.read.parquet(require_path(spark, args.vocabulary).path)


def _read_users(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_reviews(spark, args.users) if args.users else None


def _get_model_table_reader(
    spark: SparkSession, args: Namespace
) -> Callable[[str], DataFrame]:
    model_store = Store(spark, args.models)
    return (
        model_store.read
        if model_store.version
        else partial(read_table, spark, args.models)
    )


def _build_hybrid_options(args: Namespace) -> HybridOptions:
    weights = BlendWeights(*args.weights)
    return HybridOptions(
        args.pool_size, args.draw_size, args.top_n, weights, args.seed, args.recall
    )


def _build_training_options(args: Namespace) -> TrainingOptions:
    return TrainingOptions(
        args.epochs,
        args.learning_rate,
        args.batch_size,
        args.embedding_size,
        args.epsilon,
        args.seed,
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> Store:
    """Ingest new CSV files from a directory, parsing each with its own header."""
    query = ingest.start_file_ingest(
        spark, args.input, args.output, args.files_per_batch, args.interval
    )
    query.awaitTermination()
    return Store(spark, args.output)


def _run_prepare(spark: SparkSession, args: Namespace) -> Store:
    """Clean and split reviews; write the catalogue, product texts and rating matrix."""
    return prepare.prepare_reviews(
        read_reviews(spark, args.input), args.output, args.seed
    )


def _run_content(spark: SparkSession, args: Namespace) -> Store:
    """Find the most similar products for each product by text similarity."""
    raw_df = read_reviews(spark, args.input)
    encoder = _load_encoder(spark, args)
    if args.text_column:
        return content.recommend_by_column(
            raw_df, args.text_column, encoder, args.output, args.top_n, args.recall
        )
    return content.recommend_similar_products(
        raw_df, encoder, args.output, args.top_n, args.recall
    )


def _run_collaborative(spark: SparkSession, args: Namespace) -> Store:
    """Recommend products rated highly by each user's most similar users."""
    return collaborative.recommend_collaboratively(
        read_reviews(spark, args.input),
        args.output,
        args.factors,
        args.top_n,
        _read_users(spark, args),
        args.recall,
    )


def _run_neural(spark: SparkSession, args: Namespace) -> Store:
    """Train the neural rating model and recommend its top-scoring products."""
    raw_df = read_reviews(spark, args.input)
    options = _build_training_options(args)
    return rating.recommend_by_rating_model(raw_df, args.output, options, args.top_n)


def _run_train(spark: SparkSession, args: Namespace) -> Store:
    """Continue training a saved rating model without resizing it, and write the loss per epoch."""
    raw_df = read_reviews(spark, args.input)
    model = RatingModel.from_tables(_get_model_table_reader(spark, args))
    return rating.train_further(
        raw_df, model, args.output, _build_training_options(args)
    )


def _run_rating_only(spark: SparkSession, args: Namespace) -> Store:
    """Sample candidates from the top-rated products and rank them by rating only."""
    raw_df = read_reviews(spark, args.input)
    return hybrid.recommend_by_rating_only(
        raw_df, args.output, _build_hybrid_options(args), _read_users(spark, args)
    )


def _run_hybrid(spark: SparkSession, args: Namespace) -> Store:
    """Fit the text and rating models, generate recommendations for every user and write the report."""
    raw_df = read_reviews(spark, args.input)
    encoder = _load_encoder(spark, args)
    return hybrid.recommend_from_reviews(
        raw_df,
        encoder,
        args.output,
        _build_hybrid_options(args),
        _build_training_options(args),
        _read_users(spark, args),
    )


def _run_serve(spark: SparkSession, args: Namespace) -> Store:
    """Generate recommendations for every user from saved product vectors and model weights."""
    read_model_table = _get_model_table_reader(spark, args)
    vectors_df = read_model_table("product_vectors")
    model = RatingModel.from_tables(read_model_table)
    vector_size = (
        args.vector_size
        or vectors_df.selectExpr("mode(size(embedding))").first()[0]
        or 0
    )
    raw_df = read_reviews(spark, args.input)
    options = _build_hybrid_options(args)
    return hybrid.serve_from_saved_models(
        raw_df,
        vectors_df,
        vector_size,
        model,
        args.output,
        options,
        _read_users(spark, args),
    )


def _run_named_users(spark: SparkSession, args: Namespace) -> Store:
    """Fit all models on all reviews; write hybrid and collaborative recommendations for the given users."""
    raw_df = read_reviews(spark, args.input)
    users_df = _read_users(spark, args)
    require_columns(users_df, ["user_id"])
    store = named_users.fit_recommenders(
        raw_df, _load_encoder(spark, args), args.output, _build_training_options(args)
    )
    return named_users.recommend_for_users(
        store, users_df, _build_hybrid_options(args), args.collaborative_top_n
    )


def _answer(spark: SparkSession, args: Namespace) -> Store:
    """Generate recommendations for more users in an existing named-users output directory, without refitting."""
    store = Store(spark, args.output)
    users_df = read_reviews(spark, args.input)
    return named_users.recommend_for_users(
        store, users_df, _build_hybrid_options(args), args.collaborative_top_n
    )


def _start_stream(dataset: Dataset, args: Namespace) -> StreamingQuery:
    read_stream = partial(
        stream_table,
        dataset.spark,
        dataset.data_dir,
        files_per_batch=args.files_per_batch,
    )
    sink_options = {"output": args.output, "interval": args.interval}
    if args.name in _REVIEW_STREAMS:
        return _REVIEW_STREAMS[args.name](read_stream("reviews"), **sink_options)
    if args.name in _MODEL_STREAMS:
        scale = RatingScale(*args.rating_range)
        return _MODEL_STREAMS[args.name](
            read_stream("reviews"), dataset.model, scale, **sink_options
        )
    if args.name == "outcomes":
        return requests.start_outcome_matching(
            read_stream("rec_requests"), read_stream("reviews"), **sink_options
        )
    index = dataset.index_of(dataset.catalogue)
    return requests.start_reranking(
        read_stream("rec_requests"),
        dataset.catalogue,
        index,
        dataset.model,
        **sink_options,
    )


def _run_stream(spark: SparkSession, args: Namespace) -> Store:
    """Update a table incrementally as files arrive in a directory of input tables."""
    _start_stream(Dataset(spark, args.input, args.vector_size), args).awaitTermination()
    return Store(spark, args.output)


def _run_refresh(spark: SparkSession, args: Namespace) -> Store:
    """Apply review edits to the stored reviews and the tables derived from them."""
    dataset = Dataset(spark, args.input)
    edits_df = dataset.table("review_edits")
    vocabulary_df = dataset.table("token_vectors")
    return upkeep.apply_incremental_edits(
        dataset.raw_reviews, edits_df, vocabulary_df, args.output
    )


def _run_query(spark: SparkSession, args: Namespace) -> Store:
    """Run a predefined query and write the result to a table of the same name."""
    store = Store(spark, args.output)
    store.replace(args.name, all_queries()[args.name](spark, args.input))
    store.publish()
    return store


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a whole number of at least 1")
    return int(text)


def _parse_fraction(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise ArgumentTypeError(f"{text!r} is not above 0 and at most 1")
    return float(text)


def _add_job(
    subparsers, name: str, handler: Callable, input_help: str = _REVIEWS_HELP
) -> ArgumentParser:
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler, recall=None)
    parser.add_argument("input", help=input_help)
    parser.add_argument("output", help="folder for the job's tables")
    return parser


def _add_seed_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)


def _add_top_n_arg(parser: ArgumentParser, default: int) -> None:
    parser.add_argument(
        "--top-n", type=_parse_positive_int, default=default, help="length of each list"
    )


def _add_users_arg(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--users", required=required, help=f"whom to serve: {_USERS_HELP}"
    )


def _add_recall_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--recall",
        type=_parse_fraction,
        help="find only this share of the nearest neighbours, faster",
    )


def _add_encoder_args(parser: ArgumentParser) -> None:
    encoder_group = parser.add_mutually_exclusive_group(required=True)
    encoder_group.add_argument(
        "--vocabulary", help="Parquet table of (token, embedding)"
    )
    encoder_group.add_argument(
        "--transformer",
        nargs=2,
        metavar=("ONNX", "TOKENIZER"),
        help="files of a BERT-style model",
    )


def _add_training_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--epochs", type=_parse_positive_int, default=TrainingOptions.epochs
    )
    parser.add_argument(
        "--learning-rate", type=float, default=TrainingOptions.learning_rate
    )
    parser.add_argument(
        "--batch-size", type=_parse_positive_int, help="rows per step; all by default"
    )
    parser.add_argument(
        "--epsilon",
        type=float,
        help="of Adam; by default a tenth over the rows of a step",
    )
    parser.add_argument(
        "--embedding-size",
        type=_parse_positive_int,
        default=TrainingOptions.embedding_size,
    )


def _add_candidate_args(parser: ArgumentParser, defaults: HybridOptions) -> None:
    _add_seed_arg(parser)
    _add_top_n_arg(parser, defaults.top_n)
    parser.add_argument(
        "--pool-size", type=_parse_positive_int, default=defaults.pool_size
    )
    parser.add_argument(
        "--draw-size", type=_parse_positive_int, default=defaults.draw_size
    )
    parser.add_argument(
        "--weights",
        type=float,
        nargs=3,
        default=astuple(defaults.weights),
        metavar=("CONTENT", "MODEL", "RATING"),
    )


def _add_trigger_args(parser: ArgumentParser) -> None:
    parser.add_argument("--files-per-batch", type=_parse_positive_int)
    parser.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and stop"
    )


def _add_recommender_jobs(subparsers) -> None:
    parser = _add_job(subparsers, "hybrid", _run_hybrid)
    _add_encoder_args(parser)
    _add_candidate_args(parser, HybridOptions())
    _add_training_args(parser)
    _add_users_arg(parser)
    _add_recall_arg(parser)

    named_users_parser = _add_job(subparsers, "named-users", _run_named_users)
    _add_encoder_args(named_users_parser)
    _add_training_args(named_users_parser)
    _add_users_arg(named_users_parser, required=True)
    for parser in (
        named_users_parser,
        _add_job(subparsers, "answer", _answer, _USERS_HELP),
    ):
        _add_candidate_args(parser, HybridOptions())
        parser.add_argument(
            "--collaborative-top-n", type=_parse_positive_int, default=5
        )
        _add_recall_arg(parser)

    parser = _add_job(subparsers, "serve", _run_serve)
    parser.add_argument(
        "--models", required=True, help=f"output of the hybrid job, or {_TABLES_HELP}"
    )
    parser.add_argument(
        "--vector-size", type=_parse_positive_int, help="the commonest size by default"
    )
    _add_candidate_args(parser, HybridOptions())
    _add_users_arg(parser)
    _add_recall_arg(parser)

    parser = _add_job(subparsers, "rating-only", _run_rating_only)
    _add_candidate_args(parser, hybrid.RATING_ONLY_OPTIONS)
    _add_users_arg(parser)

    parser = _add_job(subparsers, "content", _run_content)
    parser.add_argument(
        "--text-column",
        help="compare by this column of the catalogue or of a product table",
    )
    _add_encoder_args(parser)
    _add_top_n_arg(parser, 5)
    _add_recall_arg(parser)

    parser = _add_job(subparsers, "collaborative", _run_collaborative)
    parser.add_argument("--factors", type=_parse_positive_int, default=N_FACTORS)
    _add_top_n_arg(parser, 5)
    _add_users_arg(parser)
    _add_recall_arg(parser)

    parser = _add_job(subparsers, "train", _run_train)
    parser.add_argument(
        "--models",
        required=True,
        help=f"output of a job that saves the model, or {_TABLES_HELP}",
    )
    _add_training_args(parser)
    _add_seed_arg(parser)

    parser = _add_job(subparsers, "neural", _run_neural)
    _add_training_args(parser)
    _add_seed_arg(parser)
    _add_top_n_arg(parser, 10)


def _add_data_jobs(subparsers) -> None:
    _add_trigger_args(
        _add_job(subparsers, "ingest", _run_ingest, "a folder of CSV files")
    )
    _add_seed_arg(_add_job(subparsers, "prepare", _run_prepare))
    _add_job(subparsers, "refresh", _run_refresh, _TABLES_HELP)

    parser = _add_job(subparsers, "stream", _run_stream, _TABLES_HELP)
    parser.add_argument(
        "name", choices=[*_REVIEW_STREAMS, *_MODEL_STREAMS, "outcomes", "rerank"]
    )
    _add_trigger_args(parser)
    parser.add_argument("--vector-size", type=_parse_positive_int, default=VECTOR_SIZE)
    parser.add_argument(
        "--rating-range",
        type=float,
        nargs=2,
        default=(1.0, 5.0),
        metavar=("LOW", "HIGH"),
    )

    parser = _add_job(subparsers, "query", _run_query, _TABLES_HELP)
    parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("shelfrank", description="Recommend products from reviews.")
    subparsers = parser.add_subparsers(title="jobs", dest="job", required=True)
    _add_recommender_jobs(subparsers)
    _add_data_jobs(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the paths of its output tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"shelfrank {args.job}")
    try:
        store = args.run(spark, args)
    except (FileNotFoundError, MissingColumnsError) as error:
        raise SystemExit(f"shelfrank: {error}") from error
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise SystemExit(
            f"shelfrank: {error.getMessageParameters()['errorMessage']}"
        ) from error
    for name in store.names():
        print(name, *store.folders(name), sep="\t")
