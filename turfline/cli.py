"""Command line for the jobs and reports, for use with ``spark-submit``.

    spark-submit turfline/cli.py refresh-player-stats --source s3a://bucket/football
    spark-submit turfline/cli.py report career_rushing_leaders \\
        --source s3a://bucket/football --output s3a://bucket/reports/leaders
    spark-submit turfline/cli.py report career_rushing_leaders --from-catalog --show 25
    spark-submit turfline/cli.py load-staging players=s3a://raw/players.csv ...
    spark-submit turfline/cli.py refresh-weather game_scores=... teams=... stadiums=...
    spark-submit turfline/cli.py ingest-game-logs --landing s3a://raw/qb/ \\
        --target s3a://bucket/cleaned/qb_games --checkpoint s3a://bucket/checkpoints/qb

Reports read staging tables from ``--source`` (a folder of ``<table>.parquet``
datasets) or, with ``--from-catalog``, the tables the refresh jobs saved.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

if __package__ in (None, ""):
    # Run as a file by spark-submit: make the package importable.
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def _reports() -> dict:
    """Every report function, by name: the public ``(spark, source)`` functions."""
    from turfline.plans import audits, forecasts, games, linkage, reports, seasons, tables, weather
    found = {}
    for module in (tables, reports, weather, games, seasons, linkage, forecasts, audits):
        for name, value in vars(module).items():
            if callable(value) and getattr(value, "__module__", None) == module.__name__ \
                    and not name.startswith("_") and name.islower() \
                    and value.__code__.co_varnames[:2] == ("spark", "source"):
                found[name] = value
    return found


def _pairs(items: list[str]) -> dict[str, str]:
    out = {}
    for item in items:
        name, _, path = item.partition("=")
        if not path:
            raise SystemExit(f"expected TABLE=PATH, got {item!r}")
        out[name] = path
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="turfline")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="run one report")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--source", help="folder of staging Parquet tables")
    report.add_argument("--from-catalog", action="store_true",
                        help="read the tables saved by the refresh jobs")
    report.add_argument("--output", help="write the result as Parquet to this new folder")
    report.add_argument("--show", type=int, default=0, help="print this many rows")

    refresh = sub.add_parser("refresh-player-stats", help="staging to modeled to cleaned")
    refresh.add_argument("--source", required=True)

    views = sub.add_parser("publish-views", help="publish the reporting views")
    views.add_argument("--source", required=True)

    load = sub.add_parser("load-staging", help="load raw statistics CSV files")
    load.add_argument("files", nargs="+", metavar="TABLE=PATH")

    weather_files = sub.add_parser("refresh-weather", help="load and refresh weather tables")
    weather_files.add_argument("files", nargs="+", metavar="TABLE=PATH")

    ingest = sub.add_parser("ingest-game-logs", help="stream quarterback game logs")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--target", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--max-files-per-trigger", type=int)

    args = parser.parse_args(argv)
    from turfline.plans import jobs
    from turfline.session import build_session
    from turfline.sources.layers import CatalogLayers
    from turfline.streaming.ingest import ingest_game_logs
    spark = build_session()
    if args.command == "report":
        source = CatalogLayers(spark) if args.from_catalog else args.source
        if source is None:
            raise SystemExit("give --source or --from-catalog")
        df = _reports()[args.name](spark, source)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        if args.show or not args.output:
            df.show(args.show or 20, truncate=False)
    elif args.command == "refresh-player-stats":
        jobs.refresh_player_stats(spark, args.source).show(truncate=False)
    elif args.command == "publish-views":
        jobs.publish_reporting_views(spark, args.source).show(truncate=False)
    elif args.command == "load-staging":
        jobs.load_staging_files(spark, _pairs(args.files)).show(truncate=False)
    elif args.command == "refresh-weather":
        jobs.refresh_weather_tables(spark, _pairs(args.files)).show(truncate=False)
    elif args.command == "ingest-game-logs":
        out = ingest_game_logs(spark, args.landing, args.target, args.checkpoint,
                               args.max_files_per_trigger)
        print(f"{out.count()} rows in {args.target}")


if __name__ == "__main__":
    main()
