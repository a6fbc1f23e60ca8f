"""Optional streaming jobs (watches) that run on a deployment's topic alongside screening."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import SparkSession

from paysieve.operators.rules import Rule
from paysieve.operators.screening import messages_to_records, screen_messages
from paysieve.plans.risk.model import FraudModel
from paysieve.settings import Settings
from paysieve.sources.stores import open_history, open_topic
from paysieve.streaming.alerting.card_testing import CardTestingDetector
from paysieve.streaming.alerting.context import HistoryEnricher
from paysieve.streaming.alerting.cooldown import AlertCooldown
from paysieve.streaming.alerting.daily_spend import DailySpendAlerts
from paysieve.streaming.alerting.feed import LateSuspiciousCollector
from paysieve.streaming.alerting.scoring import ModelScorer
from paysieve.streaming.job import StreamJob, await_all, running
from paysieve.streaming.tracking.bursts import BurstSessionizer
from paysieve.streaming.tracking.heavy_merchants import MerchantHeavyHitters
from paysieve.streaming.tracking.resends import ResendDeduplicator
from paysieve.streaming.tracking.totals import MinuteTotals, SuspiciousWindowCounts


class WatchSpec(NamedTuple):
    """A job factory taking settings and extra rules, and whether the job reads screened messages."""

    build: Callable[[SparkSession, str, Settings, Sequence[Rule]], StreamJob]
    reads_screened: bool = False


def _flag_based_watch(job_class: type[StreamJob]) -> WatchSpec:
    def build(
        spark: SparkSession, folder: str, settings: Settings, rules: Sequence[Rule]
    ):
        return job_class(spark, folder, threshold=settings.threshold, extra_rules=rules)

    return WatchSpec(build)


def _build_card_testing(
    spark: SparkSession, folder: str, settings: Settings, *_
) -> CardTestingDetector:
    return CardTestingDetector(spark, folder, threshold=settings.threshold)


def _late(
    spark: SparkSession, folder: str, settings: Settings, *_
) -> LateSuspiciousCollector:
    return LateSuspiciousCollector(spark, folder, settings.alert_policy)


def _build_model_scorer(
    spark: SparkSession, folder: str, settings: Settings, *_
) -> ModelScorer:
    if not settings.model_folder:
        raise ValueError("live scores need the model_folder setting")
    return ModelScorer(spark, folder, FraudModel(spark, settings.model_folder))


def _build_window_counts(
    spark: SparkSession, folder: str, settings: Settings, rules: Sequence[Rule]
) -> SuspiciousWindowCounts:
    return SuspiciousWindowCounts(spark, folder, settings.alert_policy, rules)


WATCHES = {
    "bursts": _flag_based_watch(BurstSessionizer),
    "card-testing": WatchSpec(_build_card_testing),
    "context": _flag_based_watch(HistoryEnricher),
    "cooldown": _flag_based_watch(AlertCooldown),
    "daily-spend": WatchSpec(lambda spark, folder, *_: DailySpendAlerts(spark, folder)),
    "heavy-merchants": _flag_based_watch(MerchantHeavyHitters),
    "late": WatchSpec(_late, reads_screened=True),
    "minute-totals": _flag_based_watch(MinuteTotals),
    "resends": WatchSpec(lambda spark, folder, *_: ResendDeduplicator(spark, folder)),
    "scores": WatchSpec(_build_model_scorer, reads_screened=True),
    "windows": WatchSpec(_build_window_counts),
}


def open_watch(
    spark: SparkSession, settings: Settings, name: str, extra_rules: Sequence[Rule] = ()
) -> StreamJob:
    """Build the named job from ``WATCHES``, stored under the deployment's home directory."""
    return WATCHES[name].build(
        spark, f"{settings.home}/watches/{name}", settings, extra_rules
    )


def run_watches(
    spark: SparkSession,
    settings: Settings,
    names: Sequence[str],
    extra_rules: Sequence[Rule] = (),
    catch_up: bool = False,
) -> None:
    """Run the named watches until stopped or caught up. If one fails, stop all and raise its error.

    Extra rules apply to watches that use the suspicious flag; card testing and daily spend use
    amounts instead. The context watch uses a snapshot of history taken at each startup.
    """
    jobs = {name: open_watch(spark, settings, name, extra_rules) for name in names}
    with ExitStack() as stack:
        if "context" in jobs:
            jobs["context"].learn_habits(open_history(spark, settings).read())
            stack.callback(jobs["context"].release_habits)
        queries = []
        for name, job in jobs.items():
            messages = open_topic(spark, settings).stream(settings.start_at, job.folder)
            if WATCHES[name].reads_screened:
                stream = screen_messages(messages, settings.threshold, extra_rules)
            else:
                stream = messages_to_records(messages)
            queries += stack.enter_context(running([job], stream, catch_up))
        await_all(queries)
