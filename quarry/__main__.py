"""Command line for the whole jobs.

    python -m quarry clean-loans  SOURCE_TABLE TARGET_TABLE [--path DIR]
    python -m quarry current-loans SOURCE_TABLE TARGET_TABLE [--path DIR]
    python -m quarry loan-reports SOURCE_TABLE REGIONS_TABLE CLEAN_TABLE OUT_DIR [--path DIR]
    python -m quarry district-report INCIDENTS_CSV CODES_CSV OUT_DIR [--fan-out]
    python -m quarry price-leaderboard PRICES_CSV OUT_DIR
    python -m quarry ip-export IP_NUMBERS_PARQUET OUT_DIR
    python -m quarry running-age LINES_DIR CHECKPOINT_DIR [--format text|parquet]
    python -m quarry classification-study EXAMS_PARQUET OUT_DIR
    python -m quarry exam-risk EXAMS_PARQUET OUT_DIR

Each job writes to a target that must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="job", required=True)
    for job in ("clean-loans", "current-loans"):
        p = sub.add_parser(job)
        p.add_argument("source_table")
        p.add_argument("target_table")
        p.add_argument("--path")
    p = sub.add_parser("loan-reports")
    p.add_argument("source_table")
    p.add_argument("regions_table")
    p.add_argument("clean_table")
    p.add_argument("out_dir")
    p.add_argument("--path")
    p = sub.add_parser("district-report")
    p.add_argument("incidents_csv")
    p.add_argument("codes_csv")
    p.add_argument("out_dir")
    p.add_argument("--fan-out", action="store_true")
    p = sub.add_parser("price-leaderboard")
    p.add_argument("prices_csv")
    p.add_argument("out_dir")
    p = sub.add_parser("ip-export")
    p.add_argument("ip_numbers")
    p.add_argument("out_dir")
    p = sub.add_parser("running-age")
    p.add_argument("lines_dir")
    p.add_argument("checkpoint_dir")
    p.add_argument("--format", default="text")
    for job in ("classification-study", "exam-risk"):
        p = sub.add_parser(job)
        p.add_argument("exams")
        p.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    if args.job == "clean-loans":
        from quarry.plans.loans import build_clean_loan_table

        build_clean_loan_table(spark, args.source_table, args.target_table, args.path)
    elif args.job == "current-loans":
        from quarry.plans.loans import build_current_loan_table

        build_current_loan_table(spark, args.source_table, args.target_table, args.path)
    elif args.job == "loan-reports":
        from quarry.plans.loans import loan_reports_job

        loan_reports_job(spark, args.source_table, args.regions_table, args.clean_table, args.out_dir, args.path)
    elif args.job == "district-report":
        from quarry.plans.incidents import district_report_job

        district_report_job(spark, args.incidents_csv, args.codes_csv, args.out_dir, fan_out=args.fan_out)
    elif args.job == "price-leaderboard":
        from quarry.plans.prices import price_leaderboard_job

        price_leaderboard_job(spark, args.prices_csv, args.out_dir)
    elif args.job == "ip-export":
        from quarry.plans.addresses import ip_decode_export_job

        ip_decode_export_job(spark.read.parquet(args.ip_numbers), args.out_dir)
    elif args.job == "running-age":
        from quarry.streaming.clients import read_line_stream, running_mean_age, write_snapshots

        lines = read_line_stream(spark, args.format, args.lines_dir)
        write_snapshots(running_mean_age(lines), args.checkpoint_dir, "running_age", sink="console").awaitTermination()
    elif args.job == "classification-study":
        from quarry.plans.classification import classification_study, save_study

        study = classification_study(spark, spark.read.parquet(args.exams))
        save_study(study, args.out_dir)
    elif args.job == "exam-risk":
        from quarry.plans.classification import exam_risk_job

        exam_risk_job(spark.read.parquet(args.exams), args.out_dir)


if __name__ == "__main__":
    main()
