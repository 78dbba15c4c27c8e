"""The command line runs the three jobs end to end on files on disk."""

import json
import os

from jamtrail.__main__ import run


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_three_jobs_from_the_command_line(spark, tmp_dir):
    # Made-up snapshots: forty jams seen in two snapshots an hour apart.
    root = f"{tmp_dir}/archive"
    for hour in (8, 9):
        jams = [{"uuid": f"J{i}", "speed": float(i), "severity": i % 5, "level": 1 + i % 4, "length": 100 + i,
                 "roadType": 1 + i % 3, "delay": 10 * i, "line": [{"x": -99.0 - i / 100, "y": 19.0}]}
                for i in range(40) if hour == 8 or i % 2 == 0]
        write(f"{root}/feed/2024/01/01/c001_{hour:02d}.json",
              json.dumps({"tiempo ": f"2024-01-01 {hour:02d}:00:00", "jams": jams}) + "\n")
    run(spark, ["lifetimes", root, "feed/**/*.json", "--output", f"{tmp_dir}/lifetimes",
                "--rejected", f"{tmp_dir}/rejected"])
    assert os.path.isdir(f"{tmp_dir}/lifetimes")
    run(spark, ["train", f"{tmp_dir}/lifetimes", "--output", f"{tmp_dir}/model", "--epochs", "2"])
    history = spark.read.csv(f"{tmp_dir}/model/history", header=True).collect()
    assert sorted(int(r.epoch) for r in history) == [0, 1]
    tree = f"{tmp_dir}/tree/2024"
    write(f"{tree}/01/data_2024-01-01 08:00:00.json", json.dumps({"jams": [{"uuid": "A", "city": "X"}]}))
    run(spark, ["observations", tree, "--output", f"{tmp_dir}/clean"])
    assert os.path.isdir(f"{tmp_dir}/clean/clean")
