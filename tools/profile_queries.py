"""Run queries and report their execution metrics from the Spark event log.

    python -m tools.profile_queries DATA_DIR [--stages] [NAME ...]

For each query, reports wall-clock and task time in seconds, job count, shuffle and spill size in megabytes, the
longest task duration, and the maximum shuffle records read by a single task, which indicates skew.
"""

from __future__ import annotations

import argparse
import json
import sys
import tempfile
import time
from collections import Counter, defaultdict
from pathlib import Path

from tillhouse.registry import QUERIES
from tillhouse.session import build_session


def read_event_log(
    path: Path,
) -> tuple[Counter, dict[str, dict[int, list[dict]]], dict[int, str]]:
    """Return job counts by query, task metrics by query and stage, and operators by stage."""
    job_counts = Counter()
    query_by_stage = {}
    operators_by_stage = {}
    task_metrics = defaultdict(lambda: defaultdict(list))
    with path.open() as log_file:
        for event in map(
            json.loads,
            (line for line in log_file if line.startswith('{"Event":"SparkListener')),
        ):
            if event["Event"] == "SparkListenerJobStart":
                query_name = event["Properties"].get("profiled.query")
                job_counts[query_name] += 1
                query_by_stage |= dict.fromkeys(event["Stage IDs"], query_name)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                task_metrics[query_by_stage[event["Stage ID"]]][
                    event["Stage ID"]
                ].append(event["Task Metrics"])
            elif event["Event"] == "SparkListenerStageCompleted":
                scopes = [
                    json.loads(rdd["Scope"])["name"]
                    for rdd in event["Stage Info"]["RDD Info"]
                    if "Scope" in rdd
                ]
                operators = dict.fromkeys(
                    scope.split()[0]
                    for scope in reversed(scopes)
                    if "Codegen" not in scope
                )
                operators_by_stage[event["Stage Info"]["Stage ID"]] = " ".join(
                    operators
                )
    return job_counts, task_metrics, operators_by_stage


def format_task_metrics(tasks: list[dict]) -> str:
    """Format the totals and maximums of the given task metrics as a fixed-width report row."""
    run_seconds = [task["Executor Run Time"] / 1000 for task in tasks]
    shuffle_mb = (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        >> 20
    )
    spill_mb = sum(task["Disk Bytes Spilled"] for task in tasks) >> 20
    max_records_read = max(
        (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        default=0,
    )
    return f"{sum(run_seconds):7.1f}{len(tasks):6}{shuffle_mb:8}{spill_mb:6}{max(run_seconds, default=0):8.1f}{max_records_read:9}"


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("names", nargs="*")
    parser.add_argument(
        "--stages",
        action="store_true",
        help="also list the stages with over a tenth of the work",
    )
    args = parser.parse_intermixed_args()

    temp_dir = Path(tempfile.mkdtemp(prefix="run-"))
    conf = {
        "spark.driver.memory": "6g",
        # Pin the young generation size so first-touch page faults, which are slow in a VM, don't distort timings.
        "spark.driver.extraJavaOptions": "-Xmn1g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(temp_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session("profile", "local[8]", conf)
    spark.sparkContext.setLogLevel("OFF")

    wall_seconds = {}
    for query_name in args.names or QUERIES:
        label = f"{query_name} again" if query_name in wall_seconds else query_name
        spark.sparkContext.setLocalProperty("profiled.query", label)
        start = time.perf_counter()
        QUERIES[query_name](spark, args.data_dir).write.format("noop").mode(
            "overwrite"
        ).save()
        wall_seconds[label] = time.perf_counter() - start
        print(f"{label} {wall_seconds[label]:.1f}", file=sys.stderr)
    event_log_path = temp_dir / spark.sparkContext.applicationId
    spark.stop()

    job_counts, task_metrics, operators_by_stage = read_event_log(event_log_path)
    print(f"{'query':36}  wall jobs   work tasks shuffle spill longest  fetched")
    for label, elapsed in wall_seconds.items():
        query_tasks = [
            task for stage_tasks in task_metrics[label].values() for task in stage_tasks
        ]
        print(
            f"{label:36}{elapsed:6.1f}{job_counts[label]:5}{format_task_metrics(query_tasks)}"
        )
        total_run_time_ms = sum(task["Executor Run Time"] for task in query_tasks)
        for stage_id, stage_tasks in task_metrics[label].items() if args.stages else ():
            if (
                sum(task["Executor Run Time"] for task in stage_tasks)
                > total_run_time_ms / 10
            ):
                print(
                    f"{'':47}{format_task_metrics(stage_tasks)}  {operators_by_stage.get(stage_id, '')}"
                )


if __name__ == "__main__":
    main()
