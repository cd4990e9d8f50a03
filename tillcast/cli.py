"""Command-line interface. Run with ``python -m tillcast`` or pass this file to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from tillcast.catalog import JOBS, get_job_description
from tillcast.config import DEFAULT_SETTINGS, Settings, load_settings
from tillcast.errors import SettingsError, TillcastError
from tillcast.operators.retrieval import answers
from tillcast.plans.analytics.jobs import refresh_dashboard
from tillcast.plans.retrieval import stage as retrieval
from tillcast.plans.workflow import stages
from tillcast.schema import FILTER_COLUMNS
from tillcast.session import build_session
from tillcast.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 on success, 1 for a failed stage, 2 for other errors."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        settings = (
            load_settings(arguments.config) if arguments.config else DEFAULT_SETTINGS
        )
        return arguments.command(arguments, settings)
    except TillcastError as error:
        print(f"tillcast: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Retail demand analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[..., int]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--config", help="TOML file with settings")
        subparser.add_argument(
            "--output", help="output folder, instead of paths.output"
        )
        subparser.set_defaults(command=handler)
        return subparser

    stage_names = list(stages.STAGES)
    stage_group = add_command("run", _cmd_run).add_mutually_exclusive_group()
    stage_group.add_argument(
        "--skip", nargs="+", choices=stage_names, default=[], help="stages to leave out"
    )
    stage_group.add_argument(
        "--only",
        nargs="+",
        choices=stage_names,
        default=stage_names,
        help="stages to run",
    )
    add_command("resume", _cmd_resume)
    add_command("dashboard", _cmd_dashboard)
    ask_parser = add_command("ask", _cmd_ask)
    ask_parser.add_argument("questions", nargs="+", metavar="QUESTION")
    for name in FILTER_COLUMNS:
        arg_type = int if name == "year" else str
        ask_parser.add_argument(
            f"--{name}", type=arg_type, help=f"use only documents of this {name}"
        )
    add_command("jobs", _cmd_list_jobs)
    job_parser = add_command("job", _cmd_run_job)
    job_parser.add_argument("name", choices=list(JOBS), metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="folder with the job's inputs"
    )
    return parser


def _cmd_run(arguments: argparse.Namespace, settings: Settings) -> int:
    """Run the stages in order, stopping at the first that fails."""
    selected_stages = set(arguments.only) - set(arguments.skip)
    return _report_outcomes(
        stages.run_stages(
            _create_workspace(arguments, settings), settings, selected_stages
        )
    )


def _cmd_resume(arguments: argparse.Namespace, settings: Settings) -> int:
    """Build the models or the retrieval store only if they are missing."""
    return _report_outcomes(
        stages.resume(_create_workspace(arguments, settings), settings)
    )


def _cmd_dashboard(arguments: argparse.Namespace, settings: Settings) -> int:
    """Recompute the dashboard metrics from the stored cleaned sales."""
    workspace = _create_workspace(arguments, settings)
    metrics_df = refresh_dashboard(workspace.spark, None, workspace.root, settings)
    for _, metric, value in metrics_df.filter("panel = 'kpi'").dropna().collect():
        print(f"{metric:15}{value:20,.2f}")
    return 0


def _cmd_ask(arguments: argparse.Namespace, settings: Settings) -> int:
    """Search the retrieval store and generate answers if an LLM endpoint is configured."""
    workspace = _create_workspace(arguments, settings)
    filters = {name: getattr(arguments, name) for name in FILTER_COLUMNS}
    questions_df = retrieval.as_questions(workspace, arguments.questions, filters)
    responses_df = retrieval.ask(workspace, questions_df, settings)
    if settings.answering.url:
        endpoint = answers.ChatEndpoint(settings.answering)
        responses_df = answers.generate_answers(
            responses_df, endpoint, settings.answering
        )
    for response in responses_df.orderBy("question_id").collect():
        fields = response.asDict()
        lines = [fields.get(name) for name in ("answer", "error", "fallback")]
        print(
            arguments.questions[response.question_id - 1],
            *filter(None, lines),
            sep="\n",
        )
        print(*(f"  - {source}\n" for source in response.sources), sep="")
    return 0


def _cmd_list_jobs(arguments: argparse.Namespace, settings: Settings) -> int:
    """List the available jobs."""
    for name in JOBS:
        print(f"{name:33}{get_job_description(name)}")
    return 0


def _cmd_run_job(arguments: argparse.Namespace, settings: Settings) -> int:
    """Run a single job and save its result as a Parquet table named after the job."""
    workspace = _create_workspace(arguments, settings)
    job = JOBS[arguments.name]
    available_kwargs = {"output_dir": workspace.root, "settings": settings}
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    workspace.save(
        arguments.name, job(workspace.spark, arguments.data, **job_kwargs)
    ).show()
    print(f"stored in {workspace.table_path(arguments.name)}")
    return 0


def _create_workspace(arguments: argparse.Namespace, settings: Settings) -> Workspace:
    root = arguments.output or settings.paths.output
    if not root:
        raise SettingsError("name an output folder with --output or paths.output")
    return Workspace(build_session(), root)


def _report_outcomes(outcomes: Sequence[stages.Outcome]) -> int:
    if not outcomes:
        print("nothing is missing")
    for outcome in outcomes:
        records = "" if outcome.records is None else f"{outcome.records:,} records"
        detail = outcome.error or records
        print(
            f"{outcome.stage:21}{outcome.status:11}{outcome.seconds:8.1f} s  {detail}"
        )
    return int(stages.failed(outcomes))


if __name__ == "__main__":
    sys.exit(main())
