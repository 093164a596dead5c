"""Serve live recommendations to the site using two processes that start and stop independently.

The ``keeper`` merges ratings from the log into each user's recent ratings, then appends the affected
user IDs to a change feed. The ``scorer`` consumes that feed, so it never scores an event before it has
been merged. It always reads a user's latest state, so duplicate notifications are harmless.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.live_scoring import ScoringRules
from reelrank.operators.lookups import BatchIds
from reelrank.operators.ranking import flatten, get_latest_records
from reelrank.operators.records import extract_log_messages
from reelrank.plans.replay import live_list_table
from reelrank.sources.outlet import ExternalSink
from reelrank.sources.schemas import Dataset
from reelrank.sources.streams import read_file_stream
from reelrank.sources.table import BatchId
from reelrank.streaming.recents import LIVE_RECENTS, LiveRecents, stored_recents
from reelrank.streaming.recommender import LiveRecommender
from reelrank.streaming.runner import CATCH_UP, StreamJob, StreamOptions

KEEPER, SCORER = "keeper", "scorer"
CHANGED_USERS = Dataset("changed_users", {"uid": "bigint"})
DELIVERED_LISTS = "delivered_lists"


def live_serving_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    roles: Sequence[str] = (KEEPER, SCORER),
    options: StreamOptions = CATCH_UP,
    rules: ScoringRules = ScoringRules(),
    outlet: ExternalSink = ExternalSink(),
) -> DataFrame:
    """Update recent ratings from the log, score them, and write new recommendations to an external sink.

    A process can run either or both ``roles``. If ``outlet`` has no sink format, recommendations are written
    as Parquet, by default to ``delivered_lists`` in the output directory. Returns each user's latest list as
    read back from the sink, with the log offset that triggered it. Running only ``keeper`` returns no rows.
    """
    if not roles or not set(roles) <= {KEEPER, SCORER}:
        raise ValueError(f"choose the roles from {KEEPER} and {SCORER}")
    job = StreamJob(spark, source, output, options)
    if not outlet.sink_format:
        outlet = ExternalSink(
            "parquet",
            outlet.sink_path or job.output.folder / DELIVERED_LISTS,
            outlet.sink_options,
        )
    job.output.folder.create_folder(f"{CHANGED_USERS.name}.parquet")
    with ExitStack() as lookups:
        query_starters = {
            KEEPER: partial(_start_recents_updater, job, rules.recents, lookups),
            SCORER: partial(_start_scorer, job, rules, outlet, lookups),
        }
        job.run_chain(
            *(
                start_query
                for role, start_query in query_starters.items()
                if role in roles
            )
        )

    table = live_list_table(job.output)
    recs_df = table.read().limit(0)
    if SCORER in roles and any(
        writer_id.startswith(SCORER) for writer_id in table.version().batches
    ):
        recs_df = get_latest_records(
            outlet.read(spark, recs_df.schema), ["uid"], "revision"
        )
    return flatten(
        recs_df.selectExpr("uid", "msg_offset AS log_offset", "n_recents", "recs"),
        keep_empty=True,
    )


def _start_recents_updater(
    job: StreamJob, count: int, lookups: ExitStack
) -> StreamingQuery:
    live_recents = LiveRecents(job, LIVE_RECENTS, count)
    stored_lookup = stored_recents(job, count)
    lookups.callback(stored_lookup.close)

    def update_recents(events: DataFrame, batch_id: BatchId) -> None:
        live_recents.push(
            events,
            BatchIds(events, "uid", events.count()),
            stored_lookup.current(),
            batch_id,
        )
        events.select("uid").distinct().write.parquet(
            job.output.files_of(CHANGED_USERS), mode="append"
        )

    return job.on_events(KEEPER, extract_log_messages(job.log()), update_recents)


def _start_scorer(
    job: StreamJob, rules: ScoringRules, outlet: ExternalSink, lookups: ExitStack
) -> StreamingQuery:
    recommender = LiveRecommender(job, rules, outlet)
    recents_table = job.output.table(LIVE_RECENTS)
    lookups.callback(recommender.close)

    def score_batch(changed_users: DataFrame, batch_id: BatchId) -> None:
        recommender.serve_latest(
            recents_table,
            BatchIds(changed_users, "uid", changed_users.count()),
            batch_id,
        )

    return job.on_batches(
        SCORER,
        read_file_stream(job.output, CHANGED_USERS, job.options.max_files, {}),
        score_batch,
    )
