"""How many bytes a job moves between its tasks, from Spark's event log of a session of its own."""

from __future__ import annotations

import json
import os
import subprocess
import sys

SESSION = """
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[2]").config(map={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4",
    "spark.eventLog.enabled": "true", "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false",
    "spark.eventLog.dir": "file://FOLDER/log", "spark.checkpoint.dir": "FOLDER/kept"}).getOrCreate()
"""


def moved_bytes(job: str, folder: str) -> int:
    """Bytes shuffled and spilled by the Python code ``job``, which finds ``spark`` and ``F``."""
    os.makedirs(f"{folder}/log")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = SESSION.replace("FOLDER", folder) + job + "\nspark.stop()\n"
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, timeout=600)
    moved = 0
    for name in os.listdir(f"{folder}/log"):
        with open(f"{folder}/log/{name}") as log:
            for event in map(json.loads, log):
                if metrics := event.get("Task Metrics"):
                    moved += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"] + metrics["Disk Bytes Spilled"]
    return moved
