"""Command-line launcher: run one job over a folder of tables.

    python -m issuelens JOB TABLES [--out FOLDER] [--format parquet] [--show N]

JOB is one of the names printed by ``python -m issuelens --list``. The result
is written to a new FOLDER when given (the folder must not exist), otherwise
its first rows are printed. The session comes from ``spark-submit`` or the
environment; jobs that keep state use its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from issuelens.plans import collect, derive, ingest, insights, landing, model, profile

JOBS = {
    # profiles of the issue table
    "issue_count": profile.issue_count,
    "count_by_language": profile.count_by_language,
    "count_by_class": profile.count_by_class,
    "duration_frequency": profile.duration_frequency,
    "duration_range": profile.duration_range,
    "missing_label_count": profile.missing_label_count,
    "profile_issue_table": profile.profile_issue_table,
    "class_share": profile.class_share,
    "format_share": profile.format_share,
    "class_share_by_language": profile.class_share_by_language,
    "ordered_counts": profile.ordered_counts,
    "preview": profile.preview,
    "duration_histogram": profile.duration_histogram,
    "stars_vs_duration": profile.stars_vs_duration,
    "stars_duration_correlation": profile.stars_duration_correlation,
    "box_stars_by_language": profile.box_stars_by_language,
    "box_duration_by_class": profile.box_duration_by_class,
    "approx_box_stars_by_language": profile.approx_box_stars_by_language,
    "approx_duration_quantiles": profile.approx_duration_quantiles,
    "repository_resolution_profile": insights.repository_resolution_profile,
    "language_duration_quartiles": insights.language_duration_quartiles,
    # collection
    "repo_search_scan": collect.repo_search_scan,
    "issue_page_scan": collect.issue_page_scan,
    "paging_errors": collect.paging_errors,
    "collect_repository_messages": collect.collect_repository_messages,
    "top_repos": collect.top_repos,
    "attach_issues": collect.attach_issues,
    "nest_issues": collect.nest_issues,
    # landing zone and ingest
    "list_landing_files": landing.list_landing_files,
    "new_files": landing.new_files,
    "json_auto_scan": landing.json_auto_scan,
    "decode_message": landing.decode_message,
    "flatten_issues": landing.flatten_issues,
    "quarantine_bad_files": landing.quarantine_bad_files,
    "ingest_landing_files": ingest.ingest_landing_files,
    "upsert_issue_table": ingest.upsert_issue_table,
    "dedupe_issues": ingest.dedupe_issue_table,
    "ingest_audit": ingest.ingest_audit,
    "parse_dates": derive.parse_dates,
    "duration_class": derive.duration_class_job,
    # model
    "vocabulary": model.vocabulary,
    "tfidf": model.tfidf,
    "stratified_split": model.stratified_split_job,
    "class_balance": model.class_balance,
    "train_classifier": model.train_classifier,
    "classification_report": model.classification_report,
    "training_metrics": model.training_metrics,
    "predict_class": model.predict_class,
    "score_issues": model.score_issues,
    "daily_prediction_mix": insights.daily_prediction_mix,
}

SCORING = {"predict_class", "score_issues"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m issuelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="new folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--model", help="score with the model saved here instead of training one")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error(f"give a job ({', '.join(sorted(JOBS))}) and a tables folder")
    if args.model and args.job not in SCORING:
        parser.error(f"--model goes with {' or '.join(sorted(SCORING))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"issuelens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables, **({"model_path": args.model} if args.model else {}))
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
