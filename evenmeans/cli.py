"""Socially fair k-means on Spark, for files of lines `x1,...,xD,label`."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from evenmeans.functions.draws import DEFAULT_SEED
from evenmeans.operators.costs import group_costs
from evenmeans.operators.mixtures import DEFAULTS
from evenmeans.operators.points import GROUPS
from evenmeans.plans import compare, deploy, generate
from evenmeans.queries.catalog import QUERIES
from evenmeans.session import build_session
from evenmeans.sources.models import Model
from evenmeans.sources.text import read_points

_CONFIG_HELP = {
    "dims": "coordinates per point",
    "a_group_ratio": "group A's share of the points",
    "a_center_ratio": "group A's share of the centers",
    "val_min": "lowest coordinate of a center",
    "val_max": "highest coordinate of a center",
    "std_dev": "deviation of the noise around a center",
}


def _run_generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write N synthetic points of two groups around K centers."""
    config = {name: getattr(args, name) for name in DEFAULTS}
    generate.generate_dataset(
        spark, args.N, args.K, args.output, seed=args.seed, **config
    )
    print(f"Wrote {args.N} points to {args.output}")


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit ordinary and fair k-means, and report what each costs the worst-served group."""
    init = Model.load(spark, args.start).centers if args.start else args.K
    if args.start and len(init) != args.K:
        raise ValueError(f"{args.start} has {len(init)} centers, not {args.K}")
    options = {
        "dims": args.dims,
        "output": args.output,
        "groups": args.groups,
        "seed": args.seed,
    }
    options |= {
        "time_apart": True,
        "on_malformed": "fail" if args.strict else "quarantine",
    }
    comparison = compare.compare_files(
        spark, args.path, args.L, init, args.M, **options
    )
    print(comparison.report, end="")


def _run_scaling(spark: SparkSession, args: argparse.Namespace) -> None:
    """Time the comparison with several numbers of workers."""
    options = {"workers": args.workers, "dims": args.dims, "seed": args.seed}
    compare.scaling_report(spark, args.path, args.L, args.K, args.M, **options).show(
        truncate=False
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit fair centers and save them as a model."""
    points = read_points(spark, args.path, args.dims, with_ids=True)
    options = {"groups": args.groups, "seed": args.seed}
    model = deploy.train_model(points, args.K, args.M, args.model, **options)
    print(f"Saved {len(model.centers)} centers to {args.model}")


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each group's cost under a saved model, or write every point's cluster as a table."""
    centers = Model.load(spark, args.model).centers
    points = read_points(spark, args.path, centers.shape[1])
    if args.output:
        deploy.score_points(points, args.model, args.output, keep=["features"])
        print(f"Wrote the assignments to {args.output}")
    else:
        group_costs(points, centers).orderBy("cost", ascending=False).show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
        print(f"Wrote the result to {args.output}")
    else:
        result.show()


def _int_at_least(minimum: int):
    def whole_number(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return whole_number


_ARGUMENTS = {
    "path": {"help": "file, folder or glob of points"},
    "model": {"help": "file of the model"},
    "N": {"type": _int_at_least(0), "help": "number of points"},
    "L": {"type": _int_at_least(1), "help": "number of partitions"},
    "K": {"type": _int_at_least(1), "help": "number of centers"},
    "M": {"type": _int_at_least(0), "help": "number of iterations"},
    "--dims": {
        "type": _int_at_least(1),
        "help": "coordinates per line (default: the most common)",
    },
    "--seed": {
        "type": _int_at_least(0),
        "default": DEFAULT_SEED,
        "help": "default: %(default)s",
    },
    "--groups": {
        "nargs": 2,
        "default": GROUPS,
        "help": "the labels to balance (default: A B)",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="evenmeans", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action, *shared_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in shared_args:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    generate_parser = add_command("generate", _run_generate, "N", "K", "--seed")
    generate_parser.add_argument(
        "output", help="folder to write, in place of any earlier one"
    )
    for name, default in DEFAULTS.items():
        option = "--" + name.replace("_", "-")
        help_text = _CONFIG_HELP[name]
        generate_parser.add_argument(
            option, type=type(default), help=f"{help_text} (default: {default})"
        )

    compare_parser = add_command(
        "compare", _run_compare, "path", "L", "K", "M", "--dims", "--seed", "--groups"
    )
    compare_parser.add_argument(
        "--start", help="model to start from instead of random centers"
    )
    compare_parser.add_argument(
        "--output", help="folder for the models, report and quarantine"
    )
    compare_parser.add_argument(
        "--strict", action="store_true", help="stop at a malformed line"
    )

    scaling_parser = add_command(
        "scaling", _run_scaling, "path", "L", "K", "M", "--dims", "--seed"
    )
    scaling_parser.add_argument(
        "--workers", type=_int_at_least(1), nargs="+", default=compare.WORKER_COUNTS
    )

    add_command(
        "train", _run_train, "path", "K", "M", "model", "--dims", "--seed", "--groups"
    )

    score_parser = add_command("score", _run_score, "path", "model")
    score_parser.add_argument(
        "--output", help="Parquet table to write, in place of any earlier one"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir", help="folder that holds the tables")
    query_parser.add_argument(
        "--output", help="new Parquet table to write instead of showing rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel("ERROR")
    try:
        args.action(spark, args)
    except (ValueError, OSError, AnalysisException, SparkRuntimeException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
