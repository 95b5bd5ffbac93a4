"""Run a job from the command line."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from signalmill.catalog import jobs
from signalmill.functions.times import DateRange, Month
from signalmill.plans.popularity import score_catalogue_csv
from signalmill.session import build_session
from signalmill.sources.outputs import OutputStore

DEFAULT_SHOW_ROWS = 20
NEURAL_NETWORK_PARAMS = ("lags", "epochs", "batch_size")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="signalmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", help="a name from the list")
    run.add_argument(
        "--data",
        required=True,
        help="the folder of input tables, or the CSV for catalogue_csv_scoring",
    )
    run.add_argument(
        "--out",
        help="the folder for the job's files and its result; without it, rows are shown",
    )
    period_group = run.add_mutually_exclusive_group()
    period_group.add_argument(
        "--month",
        type=Month.parse,
        metavar="YYYY-MM",
        help="an electricity job's month",
    )
    period_group.add_argument(
        "--days",
        type=DateRange.parse,
        metavar="START/END",
        help="or its days, without END",
    )
    run.add_argument(
        "--respondents",
        nargs="+",
        metavar="NAME",
        help="a forecast job's respondents; by default all",
    )
    run.add_argument(
        "--horizon",
        type=int,
        metavar="HOURS",
        help="how far it forecasts, or how much it holds out",
    )
    for param in NEURAL_NETWORK_PARAMS:
        run.add_argument(
            f"--{param.replace('_', '-')}", type=int, help="a setting of its LSTM"
        )
    run.add_argument("--master", help="the Spark master, unless the launcher sets it")
    run.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    registry = jobs() | {"catalogue_csv_scoring": score_catalogue_csv}
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in registry.items():
            summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
            print(f"{name:34}{summary}")
        return

    if args.job not in registry:
        parser.error(f"there is no job {args.job!r}; see 'signalmill list'")
    job = registry[args.job]
    job_params = inspect.signature(job).parameters
    io_options = {
        "out_dir": args.out,
        "month": args.month,
        "days": args.days or args.month,
    }
    io_kwargs = {
        name: value
        for name, value in io_options.items()
        if value and name in job_params
    }
    if io_options["days"] and not io_kwargs.keys() & {"month", "days"}:
        parser.error(f"{args.job} does not take {'--days' if args.days else '--month'}")
    forecast_kwargs = {
        name: value
        for name in ("respondents", "horizon")
        if (value := getattr(args, name))
    }
    lstm_kwargs = {
        name: value for name in NEURAL_NETWORK_PARAMS if (value := getattr(args, name))
    }
    if unsupported := [
        *(forecast_kwargs.keys() - job_params.keys()),
        *(() if "network" in job_params else lstm_kwargs),
    ]:
        parser.error(f"{args.job} does not take --{unsupported[0].replace('_', '-')}")
    if lstm_kwargs:
        forecast_kwargs["network"] = replace(
            job_params["network"].default, **lstm_kwargs
        )

    spark = build_session(args.master, dict(args.conf))
    result_df = job(spark, args.data, **io_kwargs, **forecast_kwargs)
    if args.out:
        OutputStore(spark, args.out).write_table("result", result_df)
    else:
        result_df.show(DEFAULT_SHOW_ROWS)
