"""Commands that submit, execute and monitor scheduled runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from coldshelf.cli import arguments as args
from coldshelf.cli.context import SUCCESS, Context
from coldshelf.errors import InvalidJob
from coldshelf.operators import history
from coldshelf.operators.schedules import parse_job_specs
from coldshelf.pace import Pace, throttle_polling
from coldshelf.plans.archive import Archiver
from coldshelf.plans.batches import Batching
from coldshelf.plans.control import SCHEDULES, ControlTables
from coldshelf.plans.ledger import Ledger
from coldshelf.plans.scheduled import ScheduleWorker, drain_queue

_CONTROL = args.database_options("control")


@args.command(
    _CONTROL,
    *args.DATE_RANGE_OPTIONS,
    args.option("--due", help=f"{args.TIME_FORMAT}; at once by default"),
    args.flag_option("--move", "delete the copied live rows"),
)
def submit(context: Context) -> None:
    """Schedule a run in the control database, initializing the database on first use."""
    options = context.options
    control = ControlTables(context.database("control"))
    due_at = options.due or datetime.now()
    pace = context.pace(Pace())
    print(
        f"schedule {control.submit(options.start_date, options.end_date, due_at, pace, options.move)}"
    )


@args.command(_CONTROL, args.required_option("--id", "the schedule", type=int))
def retune(context: Context) -> None:
    """Update a schedule's batch size or pause interval, even while it is running."""
    control = ControlTables(context.database("control"))
    scheduler_id = context.options.id
    control.retune(scheduler_id, context.pace(control.pace(scheduler_id)))


@args.command(_CONTROL, args.OUTPUT_OPTION)
def queue(context: Context) -> None:
    """List the incomplete schedules by start time, with the validation result of each."""
    specs_df = parse_job_specs(context.database("control").read(SCHEDULES))
    incomplete_df = specs_df.filter("NOT is_completed").drop("is_completed", "is_test")
    context.show(incomplete_df.orderBy("start_time", "scheduler_id"))


@args.command(
    args.database_options("control", optional=("live", "archive")),
    args.option(
        "--database-kind", default="mysql", help="of the schedules' own endpoints"
    ),
    args.option(
        "--patience-minutes",
        type=float,
        default=30,
        help="before a silent worker is replaced",
    ),
    args.option(
        "--ledger",
        metavar="FOLDER",
        help="where runs are recorded; the same for all workers",
    ),
)
def schedule(context: Context) -> int:
    """Run the oldest due schedule in the control database, unless another worker has claimed it."""
    options = context.options
    control = ControlTables(context.database("control"))
    if bool(options.live) != bool(options.archive):
        raise InvalidJob(
            "give both --live and --archive, or neither to use each schedule's own"
        )

    def build_archiver(scheduler_id: int) -> Archiver:
        get_pace = throttle_polling(lambda: control.pace(scheduler_id))
        if options.live:
            return context.archiver(get_pace)
        endpoints = control.endpoints(scheduler_id, options.database_kind)
        live, archive = (
            context.relational(endpoint, get_pace) for endpoint in endpoints
        )
        batching = Batching(get_pace, options.max_commits)
        return Archiver(
            live, archive, context.policies, context.ledger(control.database), batching
        )

    worker = ScheduleWorker(
        control, build_archiver, patience=timedelta(minutes=options.patience_minutes)
    )
    for schedule_id, passed in worker.test_connections().items():
        print(
            f"schedule {schedule_id}: the connection test {'passed' if passed else 'failed'}"
        )
    poll_result = worker.poll()
    print(poll_result)
    return context.show_run(poll_result.run) if poll_result.run else SUCCESS


@args.command(
    args.database_options("control", "live", "archive"),
    args.required_option(
        "--report-on", "the dated table whose rows the report counts", metavar="TABLE"
    ),
    *args.RESUME_OPTIONS,
    args.OUTPUT_OPTION,
)
def drain(context: Context) -> None:
    """Process all due schedules in two combined runs. Stop the workers first."""
    control = ControlTables(context.database("control"))
    archiver = context.archiver()
    report_table = context.options.report_on
    context.show(
        drain_queue(
            control, archiver, report_table, datetime.now(), context.announce_run()
        )
    )


@args.command(
    args.required_option("--ledger", "where runs are recorded", metavar="FOLDER"),
    args.flag_option(
        "--speed", "sum up the rows and seconds of past steps per table instead"
    ),
    args.OUTPUT_OPTION,
)
def runs(context: Context) -> None:
    """Show the per-table status of every run, including runs in progress."""
    ledger = Ledger(context.spark, context.options.ledger)
    if not ledger.folder.exists():
        raise InvalidJob(f"there is no ledger in {context.options.ledger}")
    summarize = history.throughput if context.options.speed else history.current_report
    report_df = summarize(ledger.progress_log()).withColumnRenamed(
        "scheduler_id", "run_id"
    )
    context.show(report_df.orderBy(*report_df.columns[:2]))


COMMANDS = (submit, retune, queue, schedule, drain, runs)
