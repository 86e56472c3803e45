"""Command line: ``python -m pitwall <command> ...``.

Commands:

* ``reload --source DIR --root DIR``: reset both layers and load every delivery (resumes after a stop);
* ``load --source DIR --root DIR --date D``: load one delivery and refresh the presentation layer;
  with ``--files``, DIR holds delivery folders with the CSV and JSON files instead of one Parquet table per feed;
* ``report NAME --source DIR [--out PATH]``: run a report or analytic query and print or save it.
"""

from __future__ import annotations

import argparse
import sys

from pitwall.plans import analytics, audits, quality, reports
from pitwall.plans.layers import Layers
from pitwall.session import build_session

REPORTS = {
    **{name: getattr(reports, name) for name in (
        "dominant_drivers", "dominant_drivers_by_era", "dominant_teams", "dominant_teams_by_era", "ranked_drivers",
        "ranked_teams", "top_drivers_by_year", "top_teams_by_year", "season_champions", "results_totals",
        "driver_season_points", "team_points_share", "points_system_rescore")},
    **{name: getattr(analytics, name) for name in (
        "circuits_with_races", "fastest_laps_per_race", "driver_race_pace", "pit_stop_summary",
        "qualifying_to_finish", "driver_career_summary", "circuit_winners", "standings_after_each_round",
        "teammate_qualifying_head_to_head", "race_lap_chart",
        "constructor_standings_after_each_round", "teammate_head_to_head", "lap_position_changes",
        "lap_time_consistency", "qualifying_gap_to_pole", "grid_conversion_rates", "team_reliability",
        "race_winners", "pit_stop_time_loss", "approx_distinct_drivers_per_season", "approx_lap_time_quantiles")},
    **{name: getattr(audits, name) for name in (
        "retirement_causes", "season_reconciliation", "result_corrections", "stint_pace", "cross_feed_conflicts")},
    **{name: getattr(quality, name) for name in (
        "feed_quality_report", "late_rows_by_delivery", "duplicate_result_keys", "delivery_row_counts",
        "describe_circuits", "preview_rows")},
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitwall")
    sub = parser.add_subparsers(dest="command", required=True)
    reload_ = sub.add_parser("reload")
    load = sub.add_parser("load")
    for p in (reload_, load):
        p.add_argument("--source", required=True, help="folder with one <feed>.parquet per feed")
        p.add_argument("--root", required=True, help="storage root of the layers")
        p.add_argument("--files", action="store_true", help="the source holds one folder of CSV and JSON files per delivery date")
        p.add_argument("--label", default="racing_feed", help="data_source label")
    load.add_argument("--date", required=True, help="delivery date (file_date)")
    load.add_argument("--checked", action="store_true", help="hold back rows about unknown races, drivers and teams")
    report = sub.add_parser("report")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--source", required=True)
    report.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        df = REPORTS[args.name](spark, args.source)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0

    from pitwall.plans import checked, ingestion, presentation, stored
    from pitwall.sources.readers import FeedStore, LandingStore
    store = (LandingStore if args.files else FeedStore)(spark, args.source)
    layers = Layers(spark, args.root)
    layers.create()
    stored.register_stored_tables(layers)
    if args.command == "reload":
        presentation.load_all_deliveries_into(layers, store, args.label).show(50, truncate=False)
    elif args.checked:
        checked.load_checked_delivery_into(layers, store, args.date, args.label).show(truncate=False)
    else:
        ingestion.ingest_delivery_into(layers, store, args.date, args.label).show(truncate=False)
        presentation.refresh_presentation_into(layers, presentation.ProcessedInputs(layers), args.date).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
