"""Payment screening on Spark.

Every setting can also be set by an environment variable, such as PAYSIEVE_HOME for --home.
Secrets are read only from the environment: PAYSIEVE_DATABASE_PASSWORD, PAYSIEVE_KAFKA_OPTIONS,
PAYSIEVE_SEARCH_OPTIONS and PAYSIEVE_WEBHOOK_URL.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve import catalog, schemas
from paysieve.deployment import Deployment
from paysieve.operators.rules import Rule
from paysieve.plans.stores.lookups import count_store_rows, sample_rows
from paysieve.plans.stores.maintenance import RETENTION_DAYS
from paysieve.session import build_session
from paysieve.settings import Settings
from paysieve.streaming.watches import WATCHES


def _setup(deployment: Deployment, arguments: Namespace) -> None:
    """Create any missing stores."""
    deployment.set_up(arguments.reset_index)


def _publish(deployment: Deployment, arguments: Namespace) -> None:
    """Publish a Parquet table of typed records to the topic."""
    deployment.publish(
        deployment.spark.read.schema(schemas.RECORD).parquet(arguments.records)
    )


def _screen(deployment: Deployment, arguments: Namespace) -> None:
    """Screen payments from the topic and write them to the index and history."""
    deployment.screen(_parse_rules(arguments), arguments.catch_up)


def _backfill(deployment: Deployment, arguments: Namespace) -> None:
    """Backfill history from a directory of archived JSON Lines files."""
    deployment.backfill(arguments.archive, _parse_rules(arguments))


def _monitor(deployment: Deployment, arguments: Namespace) -> None:
    """Poll the index and send alerts for the latest suspicious payments."""
    deployment.monitor(_parse_rules(arguments), arguments.catch_up)


def _alert_feed(deployment: Deployment, arguments: Namespace) -> None:
    """Send one alert per suspicious payment, reading directly from the topic."""
    deployment.feed_alerts(_parse_rules(arguments), arguments.catch_up)


def _resend(deployment: Deployment, arguments: Namespace) -> None:
    """Retry undelivered alerts."""
    deployment.resend()


def _watch(deployment: Deployment, arguments: Namespace) -> None:
    """Run additional streaming queries on the topic, each with its own checkpoint."""
    deployment.watch(arguments.watches, _parse_rules(arguments), arguments.catch_up)


def _findings(deployment: Deployment, arguments: Namespace) -> None:
    """Show a watch's findings so far."""
    _write_or_show(deployment.findings(arguments.watch), arguments)


def _train(deployment: Deployment, arguments: Namespace) -> None:
    """Train a model for the scores watch on history and a Parquet table of reviews."""
    deployment.train(
        deployment.spark.read.schema(schemas.REVIEW).parquet(arguments.reviews)
    )


def _recent_alerts(deployment: Deployment, arguments: Namespace) -> None:
    """Print the current alerts as JSON, without sending any."""
    print(deployment.recent_alerts(arguments.at))


def _status(deployment: Deployment, arguments: Namespace) -> None:
    """Print each output's backlog and last batch, and each store's row count and sample rows."""
    screening_reports = deployment.status(), deployment.last_batches()
    store_dfs = deployment.history.read(), deployment.index.read()
    for report in (
        *screening_reports,
        count_store_rows(*store_dfs),
        sample_rows(*store_dfs),
    ):
        report.show(truncate=False)


def _replay_quarantine(deployment: Deployment, arguments: Namespace) -> None:
    """Repair mistyped numbers in quarantined messages and load them. Stop screening first."""
    deployment.replay_quarantine(_parse_rules(arguments)).groupBy(
        "outcome"
    ).count().show()


def _restore_history(deployment: Deployment, arguments: Namespace) -> None:
    """Restore payments missing from history using the index. Stop screening first."""
    deployment.restore_history().groupBy("outcome").count().show()


def _reflag(deployment: Deployment, arguments: Namespace) -> None:
    """Recompute the flags in history from the threshold and rules. Stop screening first."""
    print(
        f"{deployment.reflag(_parse_rules(arguments), arguments.old_threshold)} flags changed"
    )


def _rebuild_index(deployment: Deployment, arguments: Namespace) -> None:
    """Rebuild the index from history. Stop screening first."""
    deployment.rebuild_index()


def _expire_index(deployment: Deployment, arguments: Namespace) -> None:
    """Delete expired documents whose payments are in history. Stop screening first."""
    deployment.expire_index(arguments.kept_days)


def _compact(deployment: Deployment, arguments: Namespace) -> None:
    """Compact both stores and print the directories that can be deleted. Stop screening first."""
    print(*deployment.compact(), sep="\n")


def _export(deployment: Deployment, arguments: Namespace) -> None:
    """Export the deployment's tables to a new directory as plain Parquet, as input for `run`."""
    deployment.export(arguments.data_dir)


def _list_jobs(arguments: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in catalog.discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: Namespace) -> None:
    """Run a job on exported tables."""
    job = catalog.discover_jobs()[arguments.job]
    parameters = dict(
        _parse_job_parameter(job, assignment) for assignment in arguments.set
    )
    _write_or_show(job(build_session(), arguments.data_dir, **parameters), arguments)


def _parse_rules(arguments: Namespace) -> list[Rule]:
    return [Rule(condition, F.expr(condition)) for condition in arguments.rule]


def _parse_job_parameter(job: Callable, assignment: str) -> tuple[str, object]:
    """Parse a ``name=value`` argument, converting the value to the type that ``job`` declares."""
    type_parsers = {int: int, float: float, str | None: str}
    type_parsers |= {datetime: _instant, datetime | None: _instant}
    parsers = {
        parameter.name: type_parsers[parameter.annotation]
        for parameter in inspect.signature(job).parameters.values()
        if parameter.annotation in type_parsers
    }
    name, _, text = assignment.partition("=")
    if name not in parsers:
        raise SystemExit(
            f"{job.__name__} has no parameter {name!r}; it has {list(parsers)}"
        )
    return name, parsers[name](text)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=False)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    group = parser.add_argument_group("settings")
    for setting in fields(Settings):
        if not setting.metadata["secret"]:
            kwargs = (
                {"action": "store_true"}
                if setting.type is bool
                else {"type": setting.type}
            )
            flag = "--" + setting.name.replace("_", "-")
            group.add_argument(flag, help=setting.metadata["meaning"], **kwargs)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paysieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    settings_parser = _build_settings_parser()

    def add_command(
        handler: Callable, needs_deployment: bool = True
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        summary = handler.__doc__
        parents = [settings_parser] if needs_deployment else []
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler, deployed=needs_deployment)
        return subparser

    add_command(_setup).add_argument(
        "--reset-index", action="store_true", help="empty the index"
    )
    add_command(_publish).add_argument("records")
    screen = add_command(_screen)
    feed = add_command(_alert_feed)
    backfill = add_command(_backfill)
    backfill.add_argument("archive")
    watch = add_command(_watch)
    monitor = add_command(_monitor)
    reflag = add_command(_reflag)
    for command in (
        screen,
        feed,
        backfill,
        watch,
        monitor,
        reflag,
        add_command(_replay_quarantine),
    ):
        command.add_argument(
            "--rule", action="append", default=[], help="SQL that also flags"
        )
    reflag.add_argument(
        "--old-threshold", type=float, help="the one that set the stored flags"
    )
    findings = add_command(_findings)
    watch.add_argument("watches", nargs="+", choices=WATCHES)
    findings.add_argument("watch", choices=WATCHES)
    for command in (screen, watch, monitor, feed):
        command.add_argument(
            "--catch-up", action="store_true", help="stop once up to date"
        )
    add_command(_recent_alerts).add_argument(
        "--at", type=_instant, help="time of the check, in UTC"
    )
    add_command(_train).add_argument("reviews")
    add_command(_expire_index).add_argument(
        "--kept-days", type=int, default=RETENTION_DAYS
    )
    for handler in (_resend, _status, _restore_history, _rebuild_index, _compact):
        add_command(handler)
    add_command(_export).add_argument("data_dir")
    add_command(_list_jobs, needs_deployment=False)
    run = add_command(_run, needs_deployment=False)
    run.add_argument("job", choices=catalog.discover_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--set", action="append", default=[], help="a job's parameter, as name=value"
    )
    for command in (run, findings):
        command.add_argument(
            "--output", help="new folder for the result; else its start is printed"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    if not arguments.deployed:
        arguments.action(arguments)
        return
    setting_names = {setting.name for setting in fields(Settings)}
    try:
        settings = Settings.from_environment(
            **{
                name: value
                for name, value in vars(arguments).items()
                if name in setting_names
            }
        )
    except ValueError as error:
        parser.error(str(error))
    arguments.action(Deployment(build_session(), settings), arguments)
