"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from nextread.functions.urls import UrlLayout
from nextread.models.boosting import BoostedTrees, BoostingSettings, SquaredError
from nextread.models.lambdarank import GAIN_SCALES, LambdaRank
from nextread.models.linear import Ridge
from nextread.models.scorer import Learner
from nextread.operators.histories import timeline
from nextread.operators.metrics import NDCG_CUTOFF, hit_rate
from nextread.operators.recommend import DEFAULT_TOP_K, MIN_SCORE
from nextread.operators.selection import METHODS
from nextread.plans.evaluation import (
    read_holdout_csv,
    run_grading_job,
    run_hit_job,
    run_ndcg_job,
)
from nextread.plans.features import (
    FEATURE_INPUT_TABLES,
    FeatureSettings,
    run_feature_job,
    run_refresh_job,
)
from nextread.plans.full_run import RUN_INPUT_TABLES, STAGES, run_all, run_all_from_csv
from nextread.plans.ingest import (
    convert_csv_inputs,
    ingest_files,
    merge_delivery,
    start_table,
    get_stored_table,
)
from nextread.plans.prediction import (
    Service,
    load_all_readers,
    describe_serving,
    recommend_to_reader,
    run_prediction_job,
    run_request_job,
)
from nextread.plans.training import (
    LISTWISE_SETTINGS,
    model_store,
    run_selection_job,
    run_training_job,
    run_training_set_job,
)
from nextread.queries import (
    content,
    engagement,
    evaluation,
    features,
    ingest,
    prediction,
    profiling,
    streams,
    training,
)
from nextread.session import build_session
from nextread.sources.batch_table import BatchTable
from nextread.sources.csv_files import parse_csv_files, watch_folder
from nextread.sources.csv_tables import write_csv
from nextread.sources.deliveries import (
    ARTICLE_FOLDER,
    HISTORY_FOLDER,
    ArrivingFiles,
    rename_headers,
)
from nextread.sources.filesystem import join_path
from nextread.sources.model_store import (
    CHAMPION,
    STAGING,
    ModelSource,
    TreeTableModelSource,
)
from nextread.sources.tables import (
    read_checked_table,
    read_table,
    stream_delivery,
    stream_table,
)
from nextread.sources.workspace import Workspace
from nextread.streaming.history_files import start_history_files
from nextread.streaming.live_catalogue import start_live_views
from nextread.streaming.requests import start_responses
from nextread.streaming.runner import StreamSettings
from nextread.streaming.views import (
    start_category_profiles,
    start_hourly_activity,
    start_view_features,
)
from nextread.streaming.visit_gaps import start_visit_gaps

Options = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        features,
        training,
        prediction,
        evaluation,
        ingest,
        engagement,
        profiling,
        content,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "history-files": start_history_files,
    "view-features": start_view_features,
    "visit-gaps": start_visit_gaps,
    "category-profiles": start_category_profiles,
    "hourly-activity": start_hourly_activity,
    "live-views": start_live_views,
    "responses": start_responses,
}
INPUT_FORMATS = ("parquet", "csv")


def _features(workspace: Workspace, options: Options) -> None:
    """Build the feature tables from the raw histories and articles."""
    data_root = options.data
    if options.input_format == "csv":
        sources = {
            table: join_path(options.data, table) for table in FEATURE_INPUT_TABLES
        }
        data_root = convert_csv_inputs(workspace, sources, dict(options.header))
    run_feature_job(data_root, workspace, _build_feature_settings(options))


def _refresh(workspace: Workspace, options: Options) -> None:
    """Merge incoming CSV files into the stored histories and catalogue, then rebuild the feature tables."""
    sources = dict(
        zip(FEATURE_INPUT_TABLES, (options.histories, options.articles), strict=True)
    )
    for table in sources:
        _init_table(workspace, options, table)
    batches = {
        table: _read_csv_batch(workspace, options, paths)
        for table, paths in sources.items()
        if paths
    }
    run_refresh_job(workspace, batches, _build_feature_settings(options))


def _sets(workspace: Workspace, options: Options) -> None:
    """Build the train and test sets from the final feature table."""
    run_training_set_job(workspace)


def _select(workspace: Workspace, options: Options) -> DataFrame:
    """Run feature selection and write the training set with only the selected features."""
    return run_selection_job(workspace, options.method)


def _train(workspace: Workspace, options: Options) -> None:
    """Fit a ranker on the training set and save it as a new model version."""
    # Listwise scores have no fixed scale, so these models need their own score threshold before serving.
    run_training_job(
        workspace,
        _build_learner(options),
        options.alias or (STAGING if options.listwise else CHAMPION),
    )


def _promote(workspace: Workspace, options: Options) -> None:
    """Assign an alias to a model version, effective immediately or for requests from a given timestamp onward."""
    model_store(workspace).set_alias(options.alias, options.version, options.since)


def _info(workspace: Workspace, options: Options) -> DataFrame:
    """Show the model an alias resolves to and the number of readers and articles it can score."""
    return describe_serving(
        workspace, _get_model_source(workspace, options), options.alias
    )


def _recommend(workspace: Workspace, options: Options) -> None:
    """Write article recommendations for every reader."""
    users_df = load_all_readers(workspace.spark, options.data)
    run_prediction_job(
        workspace,
        users_df,
        _get_model_source(workspace, options),
        options.alias,
        options.length,
        options.min_score,
    )


def _reader(workspace: Workspace, options: Options) -> DataFrame:
    """Show recommendations for a single reader. Unknown readers are supported."""
    model_source = _get_model_source(workspace, options)
    return recommend_to_reader(
        workspace,
        options.user_id,
        model_source,
        options.alias,
        options.length,
        options.min_score,
    )


def _timeline(workspace: Workspace, options: Options) -> DataFrame:
    """Write a reader's history in chronological order and show the first rows."""
    histories_df, articles_df = (
        _read_current_table(workspace, options, table) for table in FEATURE_INPUT_TABLES
    )
    return workspace.write(
        "queries/timeline", timeline(options.user_id, histories_df, articles_df)
    ).orderBy("step_no")


def _answer(workspace: Workspace, options: Options) -> None:
    """Write one response for every stored request."""
    requests_df = read_table(workspace.spark, options.data, "rec_requests")
    run_request_job(
        workspace, requests_df, _get_model_source(workspace, options), options.alias
    )


def _hit_rate(workspace: Workspace, options: Options) -> DataFrame:
    """Show the hit rate: the fraction of validation readers who read at least one recommended article."""
    if options.holdout_csv:
        holdout_df = read_holdout_csv(
            workspace, options.holdout_csv, dict(options.header)
        )
    else:
        holdout_df = read_table(workspace.spark, options.data, "holdout_reads")
    model_source = _get_model_source(workspace, options)
    details_df = run_hit_job(
        workspace,
        holdout_df,
        model_source,
        options.alias,
        options.length,
        options.min_score,
        options.readers,
    )
    return hit_rate(details_df)


def _ndcg(workspace: Workspace, options: Options) -> DataFrame:
    """Show a model's NDCG on the test set."""
    return run_ndcg_job(
        workspace, _get_model_source(workspace, options), options.alias, options.cutoff
    )


def _grade(workspace: Workspace, options: Options) -> None:
    """Evaluate submitted CSV rankings against relevance labels and write the per-reader and mean NDCG."""
    run_grading_job(
        workspace, dict(options.submissions), options.labels, dict(options.header)
    )


def _run(workspace: Workspace, options: Options) -> None:
    """Run feature engineering, training, prediction and evaluation in order."""
    settings = (
        options.start_at,
        _build_feature_settings(options),
        _build_learner(options),
    )
    if options.input_format == "csv":
        input_dirs = (join_path(options.data, table) for table in RUN_INPUT_TABLES)
        run_all_from_csv(*input_dirs, workspace, dict(options.header), *settings)
    else:
        run_all(options.data, workspace, *settings)


def _ingest(workspace: Workspace, options: Options) -> None:
    """Ingest CSV files into a table, skipping corrupt files."""
    records_df = ingest_files(
        workspace, options.files, options.table, dict(options.header)
    )
    workspace.write(f"ingest/{options.table}", records_df)


def _merge(workspace: Workspace, options: Options) -> None:
    """Upsert article CSV files into the stored catalogue, initializing it from the raw articles if needed."""
    _init_table(workspace, options, "articles")
    merge_delivery(workspace, _read_csv_batch(workspace, options, options.files))


def _stream(workspace: Workspace, options: Options) -> None:
    """Run a streaming job, resuming from its checkpoint in the workspace."""
    spark = workspace.spark

    def read_table_stream(table: str) -> DataFrame:
        return stream_table(spark, options.data, table, options.files_per_batch)

    def read_file_stream(folder: str) -> ArrivingFiles:
        if options.folder:
            return watch_folder(spark, options.folder)
        return stream_delivery(spark, options.data, folder, options.files_per_batch)

    match options.name:
        case "history-files":
            inputs = [read_file_stream(HISTORY_FOLDER)]
        case "responses":
            inputs = [
                read_table_stream("rec_requests"),
                Service(
                    workspace, _get_model_source(workspace, options), options.alias
                ),
            ]
        case "view-features" | "category-profiles":
            inputs = [
                read_table_stream("page_views"),
                lambda: _read_current_table(workspace, options, "articles"),
            ]
        case "live-views":
            inputs = [
                read_table_stream("page_views"),
                read_file_stream(ARTICLE_FOLDER),
                _init_table(workspace, options, "articles"),
            ]
        case _:
            inputs = [read_table_stream("page_views")]
    STREAMS[options.name](
        *inputs, workspace, StreamSettings(options.interval, options.buckets)
    ).finish()


def _query(workspace: Workspace, options: Options) -> None:
    """Run a predefined query and write the result to queries/<name> in the workspace."""
    result_df = QUERIES[options.name](workspace.spark, options.data)
    table = f"queries/{options.name}"
    if options.csv:
        write_csv(result_df, workspace.path(table))
    else:
        workspace.write(table, result_df)


def _get_model_source(workspace: Workspace, options: Options) -> ModelSource:
    return (
        TreeTableModelSource(workspace.spark, options.data)
        if options.given_models
        else model_store(workspace)
    )


def _read_csv_batch(
    workspace: Workspace, options: Options, paths: Sequence[str]
) -> DataFrame:
    return rename_headers(parse_csv_files(workspace.spark, paths), dict(options.header))


def _init_table(workspace: Workspace, options: Options, table: str) -> BatchTable:
    return start_table(
        workspace, table, read_checked_table(workspace.spark, options.data, table)
    )


def _read_current_table(
    workspace: Workspace, options: Options, table: str
) -> DataFrame:
    """Read the catalogue or histories with all merged batches, falling back to the raw table if there are none."""
    stored_table = get_stored_table(workspace, table)
    return (
        stored_table.read()
        if stored_table.batches()
        else read_table(workspace.spark, options.data, table)
    )


def _build_feature_settings(options: Options) -> FeatureSettings:
    return FeatureSettings(
        sample_rate=options.sample_rate,
        cold_start_threshold=options.cold_start_threshold,
        target_range=options.target_range,
        url_layout=UrlLayout(options.host_prefix, options.section_end),
    )


def _build_learner(options: Options) -> Learner:
    if options.linear:
        return Ridge()
    param_names = ("n_trees", "learning_rate", "max_depth", "max_leaves", "max_lag")
    overrides = {
        name: value
        for name in param_names
        if (value := getattr(options, name)) is not None
    }
    if getattr(options, "listwise", False):
        return BoostedTrees(
            LambdaRank(options.gain), replace(LISTWISE_SETTINGS, **overrides)
        )
    return BoostedTrees(SquaredError(), BoostingSettings(**overrides))


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    (
        data_args,
        csv_args,
        format_args,
        feature_args,
        boosting_args,
        model_args,
        top_k_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    data_args.add_argument(
        "--data",
        required=True,
        help="root of the raw tables, local or in an object store",
    )
    csv_args.add_argument(
        "--header",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=COLUMN",
        help="map a CSV header",
    )
    format_args.add_argument(
        "--input-format",
        choices=INPUT_FORMATS,
        default="parquet",
        help="CSV lies in <data>/<table>/",
    )
    feature_args.add_argument(
        "--sample-rate", type=float, default=FeatureSettings.sample_rate
    )
    feature_args.add_argument(
        "--cold-start-threshold", type=int, default=FeatureSettings.cold_start_threshold
    )
    feature_args.add_argument(
        "--target-range", type=int, default=FeatureSettings.target_range
    )
    feature_args.add_argument(
        "--host-prefix",
        default=UrlLayout.host_prefix,
        help="text before a url's section",
    )
    feature_args.add_argument(
        "--section-end",
        default=UrlLayout.section_end,
        help="text after a url's section",
    )
    boosting_args.add_argument("--n-trees", type=int)
    boosting_args.add_argument("--learning-rate", type=float)
    boosting_args.add_argument("--max-depth", type=int)
    boosting_args.add_argument("--max-leaves", type=int)
    boosting_args.add_argument(
        "--max-lag", type=int, help="how many trees old the gradients of a split may be"
    )
    boosting_args.add_argument(
        "--linear", action="store_true", help="fit a ridge regression instead of trees"
    )
    model_args.add_argument("--alias", default=CHAMPION)
    model_args.add_argument(
        "--given-models",
        action="store_true",
        help="use ranker_trees, not the trained models",
    )
    top_k_args.add_argument("--length", type=int, default=DEFAULT_TOP_K)
    top_k_args.add_argument("--min-score", type=float, default=MIN_SCORE)

    parser = argparse.ArgumentParser(
        prog="nextread", fromfile_prefix_chars="@", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--workspace", required=True, help="folder for the jobs' tables and models"
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("features", _features, data_args, format_args, csv_args, feature_args)
    refresh_parser = add_command("refresh", _refresh, data_args, csv_args, feature_args)
    refresh_parser.add_argument(
        "--histories", nargs="+", help="delivered CSV files, globs or folders"
    )
    refresh_parser.add_argument(
        "--articles", nargs="+", help="delivered CSV files, globs or folders"
    )
    add_command("sets", _sets)
    add_command("select", _select).add_argument("method", choices=METHODS)
    train_parser = add_command("train", _train, boosting_args)
    train_parser.add_argument(
        "--listwise",
        action="store_true",
        help="use LambdaRank instead of squared error",
    )
    train_parser.add_argument(
        "--alias", help=f"by default {CHAMPION}, or {STAGING} for a listwise model"
    )
    train_parser.add_argument(
        "--gain",
        choices=GAIN_SCALES,
        default=GAIN_SCALES[0],
        help="of a label, for --listwise",
    )
    promote_parser = add_command("promote", _promote)
    promote_parser.add_argument("version", type=int)
    promote_parser.add_argument("--alias", default=CHAMPION)
    promote_parser.add_argument(
        "--since", type=datetime.fromisoformat, help="such as 2024-04-16T00:00:00Z"
    )
    add_command("info", _info, data_args, model_args)
    add_command("recommend", _recommend, data_args, model_args, top_k_args)
    add_command("reader", _reader, data_args, model_args, top_k_args).add_argument(
        "user_id"
    )
    add_command("timeline", _timeline, data_args).add_argument("user_id")
    add_command("answer", _answer, data_args, model_args)
    hit_rate_parser = add_command(
        "hit-rate", _hit_rate, data_args, csv_args, model_args, top_k_args
    )
    hit_rate_parser.add_argument(
        "--readers", type=int, help="evaluate a random sample of this many readers"
    )
    hit_rate_parser.add_argument(
        "--holdout-csv", help="a validation CSV file to use instead of holdout_reads"
    )
    add_command("ndcg", _ndcg, data_args, model_args).add_argument(
        "--cutoff", type=int, default=NDCG_CUTOFF
    )
    grade_parser = add_command("grade", _grade, csv_args)
    grade_parser.add_argument(
        "submissions", type=_assignment, nargs="+", metavar="NAME=FILES"
    )
    grade_parser.add_argument(
        "--labels", required=True, help="CSV files of user_id, page_id and relevance"
    )
    run_parser = add_command(
        "run", _run, data_args, format_args, csv_args, feature_args, boosting_args
    )
    run_parser.add_argument("--start-at", choices=STAGES, default=STAGES[0])
    ingest_parser = add_command("ingest", _ingest, csv_args)
    ingest_parser.add_argument("table", choices=("articles", "reader_histories"))
    ingest_parser.add_argument("files", nargs="+", help="CSV files, globs or folders")
    add_command("merge", _merge, data_args, csv_args).add_argument(
        "files", nargs="+", help="CSV files, globs or folders"
    )
    stream_parser = add_command("stream", _stream, data_args, model_args)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, the job ends when it has caught up",
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=StreamSettings.n_buckets,
        help="by reader or page; keep it fixed",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="take a table's backlog this many files at a time",
    )
    stream_parser.add_argument(
        "--folder", help="watch this folder for CSV files instead of landing_files"
    )
    query_parser = add_command("query", _query, data_args)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show its report, if it returns one."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nextread").setLevel(logging.INFO)
    report_df = options.job(Workspace(build_session(), options.workspace), options)
    if report_df is not None:
        report_df.show(100, truncate=False)
