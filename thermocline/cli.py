"""Run one job over a folder of tables from the command line.

    python -m thermocline.cli JOB FOLDER [--out PATH] [--show N]
    spark-submit --py-files thermocline.zip thermocline/cli.py JOB FOLDER [--out PATH] [--show N]

JOB is the name of any job function in ``thermocline.plans`` or
``thermocline.streaming`` (for example ``train_temperature_model`` or
``sync_prediction_index``). The result is written as parquet to ``--out``, or
its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

_MODULES = (
    "thermocline.plans.topic_reports",
    "thermocline.plans.csv_reports",
    "thermocline.plans.training",
    "thermocline.plans.model_reports",
    "thermocline.plans.prediction_reports",
    "thermocline.plans.index_jobs",
    "thermocline.plans.sensor_index",
    "thermocline.plans.topic_offsets",
    "thermocline.plans.history",
    "thermocline.plans.retraining",
    "thermocline.plans.replay",
    "thermocline.plans.temperature_tables",
    "thermocline.streaming.scoring",
    "thermocline.streaming.monitors",
    "thermocline.streaming.index",
)


def find_job(name: str):
    """The job function called ``name``: it takes (spark, folder) and returns a DataFrame."""
    for module_name in _MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module_name and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one thermocline job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"thermocline-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
