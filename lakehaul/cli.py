"""The command line. Options that never change can be kept in a file and given as ``@file``."""

import argparse
import inspect
import signal
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

import lakehaul
from lakehaul import defaults
from lakehaul.commands.repair import IS_UNVERIFIED
from lakehaul.operators.inventory import LISTING_LIMIT
from lakehaul.operators.runs import run_summary
from lakehaul.plans.catalog import JOBS
from lakehaul.stores import FolderStore, S3Store

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if it could not start or if any file failed."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(lakehaul.build_session(), args) or 0
    except (OSError, LookupError, ValueError) as error:
        print(f"lakehaul: {error}", file=sys.stderr)
        return 1


def _upload(spark: SparkSession, args: argparse.Namespace) -> int:
    store = _create_store(args)
    job = (
        spark,
        args.roots,
        store,
        args.state,
        _build_upload_options(args, skip_existing=args.skip_existing),
    )
    with _cancel_on_signal() as on_start:
        if args.until_done:
            runs = lakehaul.upload_until_done(
                *job, resume=args.resume, on_start=on_start, on_run=_print_progress
            )
            outcome = runs[-1] if runs else None
        else:
            outcome = lakehaul.upload(
                *job,
                resume=args.resume,
                dry_run=args.dry_run,
                probes=lakehaul.probe_link(spark, store) if args.probe else None,
                on_start=on_start,
                on_progress=_print_progress,
            )
    if outcome is None:
        print("Nothing to send.")
        return 0
    if isinstance(outcome, lakehaul.DryRun):
        outcome.summary.show(truncate=False, vertical=True)
        _print_table(outcome.extensions.orderBy("position"))
        _print_table(outcome.problems)
        files = outcome.files if args.verbose else outcome.files.filter("in_preview")
        _print_rows(
            files.orderBy("position").select("position", "size_human", "object_key")
        )
        return 0
    outcome.summary().show(truncate=False, vertical=True)
    if outcome.totals["failed_files"]:
        _print_table(outcome.errors())
        print(f"Session {outcome.session_id} stays open. Run again with --resume.")
        return 1
    return 0


def _cancel(spark: SparkSession, args: argparse.Namespace) -> None:
    if not (run_ids := lakehaul.cancel(spark, args.state, args.session)):
        raise LookupError(f"Session {args.session} has no run that is going.")
    print("Asked to stop:", *run_ids)


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    findings = lakehaul.verify(
        spark, args.roots, _create_store(args), _build_upload_options(args)
    )
    return _print_findings(findings, findings.filter(IS_UNVERIFIED))


def _repair(spark: SparkSession, args: argparse.Namespace) -> int:
    done = lakehaul.repair(
        spark,
        args.roots,
        _create_store(args),
        args.state,
        args.findings,
        _build_upload_options(args),
    )
    print(done.run or "Nothing to send.")
    return _print_findings(done.findings, done.unproven)


def _finish(spark: SparkSession, args: argparse.Namespace) -> int:
    open_store = partial(_open_store, _get_connection_settings(args))
    results = lakehaul.resume_sessions(
        spark, args.roots, open_store, args.state, args.concurrency
    )
    _print_table(run_summary(results).orderBy("run_id"))
    return int(not results.filter("status = 'failed'").isEmpty())


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    sessions = lakehaul.status(
        spark, args.folder, json_checkpoints=args.json_checkpoints
    )
    _print_table(sessions.orderBy("created", ascending=False))


def _cleanup(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_table(
        lakehaul.cleanup_sessions(spark, args.state, _create_store(args), args.session)
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    chunk_bytes = args.chunk_size * defaults.MIB
    _print_table(
        lakehaul.adopt_checkpoints(spark, args.folder, args.state, chunk_bytes)
    )


def _ls(spark: SparkSession, args: argparse.Namespace) -> None:
    objects = lakehaul.ls(spark, _create_store(args), args.prefix, args.max)
    _print_rows(objects.select("modified", "size_human", "object_key"))


def _logs(spark: SparkSession, args: argparse.Namespace) -> None:
    rows = lakehaul.logs(
        spark, args.folder, args.show, tail=args.tail, as_json=args.json
    )
    _print_rows(rows if args.show is None else rows.drop("log_name", "line_no"))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    if args.keep and "out_dir" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{args.name} makes nothing but its result; write that with --out."
        )
    rows = (
        job(spark, args.data_dir, out_dir=args.keep)
        if args.keep
        else job(spark, args.data_dir)
    )
    if args.out:
        rows.write.parquet(args.out)
    else:
        _print_table(rows)


def _build_upload_options(
    args: argparse.Namespace, skip_existing: bool = False
) -> lakehaul.UploadOptions:
    return lakehaul.UploadOptions(
        prefix=args.prefix,
        recursive=args.recursive,
        include=args.include,
        exclude=args.exclude,
        chunk_bytes=args.chunk_size * defaults.MIB,
        concurrency=args.concurrency,
        skip_existing=skip_existing,
        wave_files=args.wave_files,
    )


def _get_connection_settings(args: argparse.Namespace) -> dict:
    settings = {name: getattr(args, name) for name in ("endpoint", "region", "profile")}
    return settings | {"verify_ssl": not args.no_verify_ssl}


def _create_store(args: argparse.Namespace) -> lakehaul.Store:
    if args.bucket.startswith("s3://"):
        return S3Store(
            args.bucket.removeprefix("s3://"), **_get_connection_settings(args)
        )
    return FolderStore(args.bucket)


def _open_store(connection: dict, bucket: str) -> lakehaul.Store:
    """The store of a session, which names a folder by its absolute path."""
    return (
        FolderStore(bucket) if bucket.startswith("/") else S3Store(bucket, **connection)
    )


@contextmanager
def _cancel_on_signal() -> Iterator[Callable[[lakehaul.Run], None]]:
    """Once a run has started, the first interrupt stops it in good order and a second one at once."""
    usual = {number: signal.getsignal(number) for number in _STOP_SIGNALS}

    def restore() -> None:
        for number, handler in usual.items():
            signal.signal(number, handler)

    def on_start(run: lakehaul.Run) -> None:
        def cancel(*_: object) -> None:
            restore()
            run.cancel()

        print(
            f"Run {run.run_id} of session {run.session_id} has begun.", file=sys.stderr
        )
        for number in _STOP_SIGNALS:
            signal.signal(number, cancel)

    try:
        yield on_start
    finally:
        restore()


def _print_findings(findings: DataFrame, unproven: DataFrame) -> int:
    _print_table(findings.groupBy("finding").count().orderBy("finding"))
    _print_rows(unproven.select("finding", "object_key"))
    return int(not unproven.isEmpty())


def _print_table(rows: DataFrame) -> None:
    print(*rows.columns, sep="\t")
    _print_rows(rows)


def _print_rows(rows: DataFrame) -> None:
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def _print_progress(run: lakehaul.Run) -> None:
    print(run, file=sys.stderr)


def _build_parser() -> argparse.ArgumentParser:
    connection = argparse.ArgumentParser(add_help=False)
    connection.add_argument(
        "--endpoint", default="", help="URL of an S3-compatible store"
    )
    connection.add_argument("--region", default=defaults.REGION)
    connection.add_argument(
        "--profile", help="the credentials profile to use on every machine"
    )
    connection.add_argument(
        "--no-verify-ssl", action="store_true", help="accept any certificate"
    )
    store = argparse.ArgumentParser(add_help=False, parents=[connection])
    store.add_argument(
        "-b", "--bucket", required=True, help="s3://NAME, or a mounted folder"
    )
    state = argparse.ArgumentParser(add_help=False)
    state.add_argument(
        "--state", required=True, help="shared folder for sessions and logs"
    )
    chunked = argparse.ArgumentParser(add_help=False)
    chunked.add_argument(
        "--chunk-size", type=int, default=defaults.CHUNK_SIZE_MB, metavar="MIB"
    )
    roots = argparse.ArgumentParser(add_help=False)
    roots.add_argument("roots", nargs="+")
    roots.add_argument(
        "--concurrency", type=int, default=defaults.CONCURRENCY, help="requests in all"
    )
    files = argparse.ArgumentParser(add_help=False, parents=[roots, chunked])
    files.add_argument("-p", "--prefix", default="")
    files.add_argument("-r", "--recursive", action="store_true")
    files.add_argument("--include", action="append", default=[], metavar="GLOB")
    files.add_argument("--exclude", action="append", default=[], metavar="GLOB")
    files.add_argument(
        "--wave-files", type=int, metavar="N", help="log results after this many files"
    )

    parser = argparse.ArgumentParser(
        "lakehaul", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument("--version", action="version", version=lakehaul.__version__)
    commands = parser.add_subparsers(required=True)

    def command(
        run, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, parents=parents
        )
        added.set_defaults(run=run)
        return added

    upload = command(_upload, "copy files and folders to a bucket", store, state, files)
    upload.add_argument("--skip-existing", action="store_true", help="by key and size")
    upload.add_argument(
        "--resume", action="store_true", help="continue the latest open session"
    )
    upload.add_argument(
        "--probe", action="store_true", help="measure the link for an estimate"
    )
    upload.add_argument(
        "-v", "--verbose", action="store_true", help="list all files in a dry run"
    )
    mode = upload.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="only report what would be sent"
    )
    mode.add_argument(
        "--until-done", action="store_true", help="resume while there is progress"
    )

    command(_cancel, "stop a session's run in good order", state).add_argument(
        "session"
    )

    command(_verify, "compare a bucket with its sources, byte for byte", store, files)
    repair = command(
        _repair,
        "verify, then send again what is missing or damaged",
        store,
        state,
        files,
    )
    repair.add_argument(
        "--findings", required=True, help="new folder for the table of findings"
    )

    status = command(_status, "show how far the open sessions have come")
    status.add_argument("folder", help="a state folder")
    status.add_argument(
        "--json-checkpoints", action="store_true", help="it holds JSON documents"
    )

    cleanup = command(
        _cleanup, "abort open uploads and close their sessions", store, state
    )
    which = cleanup.add_mutually_exclusive_group(required=True)
    which.add_argument("--session", action="append", metavar="ID")
    which.add_argument("--all", action="store_true", help="every session of the bucket")

    adopt = command(
        _adopt, "take over the sessions of a JSON checkpoint folder", state, chunked
    )
    adopt.add_argument("folder")
    command(_finish, "resume all open sessions in one job", connection, state, roots)

    ls = command(_ls, "list the objects under a prefix", store)
    ls.add_argument("prefix", nargs="?", default="")
    ls.add_argument("--max", type=int, default=LISTING_LIMIT)

    logs = command(_logs, "list the audit logs or show one")
    logs.add_argument("folder", help="a log folder, such as STATE/logs")
    logs.add_argument("show", nargs="?", help="an index, a name or a piece of a name")
    logs.add_argument("-n", "--tail", type=int, default=0)
    logs.add_argument("--json", action="store_true")

    report = command(_report, "run a ready-made job on a folder of tables")
    report.add_argument(
        "name", choices=sorted(JOBS), metavar="name", help="one of %(choices)s"
    )
    report.add_argument("data_dir")
    report.add_argument(
        "--out", help="write the whole result as Parquet instead of showing it"
    )
    report.add_argument(
        "--keep", metavar="FOLDER", help="where to put the job's model, logs or tables"
    )
    return parser
