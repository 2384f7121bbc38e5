import csv
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cabcast.sources import reports
from cabcast.sources.outputs import DeliveryTable, PartitionedTable, overwrite_table
from cabcast.sources.workspace import materialize, scratch_tables, shared_folder
from cabcast.trips.requests import newest_messages
from tests.comparing import table, values
from tests.stopping import InjectedFailure, stop_before_commit

SCHEMA = "n int, part string"


@pytest.fixture
def stored(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, f"{tmp_path}/a table [1]", "part", SCHEMA
    )
    partitioned_table.replace(table(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    return partitioned_table


def test_replace_changes_only_written_and_listed_partitions(spark, stored):
    stored.replace(
        table(spark, SCHEMA, [(4, "a"), (5, "d")]), partitions=["a", "b", "absent"]
    )
    assert sorted(values(stored.read())) == [(3, "c"), (4, "a"), (5, "d")]
    assert stored.partitions() == {"a", "c", "d"} and values(
        stored.read_partition("c")
    ) == [3]
    assert sorted(pq.read_table(stored.path)["n"].to_pylist()) == [3, 4, 5]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, stored):
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "int(if(id = 7, raise_error('lost'), id)) AS n", "'a' AS part"
    )
    with pytest.raises(PySparkException, match="lost"):
        stored.replace(failing_df)
    with stop_before_commit("a table"), pytest.raises(InjectedFailure):
        stored.replace(table(spark, SCHEMA, [(9, "a")]))
    stored.replace(table(spark, SCHEMA, [(4, "d")]))
    assert sorted(values(stored.read(), "n")) == [1, 2, 3, 4]


@pytest.mark.parametrize("request_id", ["id", "xxhash64(id)"])
def test_upsert_writes_only_incoming_rows(spark, tmp_path, request_id):
    def make_messages(ids_df, sent_at):
        return ids_df.selectExpr(
            f"{request_id} AS request_id", f"{sent_at} AS sent_at", "id AS message_id"
        )

    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    requests_table = DeliveryTable(
        str(tmp_path), make_messages(spark.range(0), 0), newest_messages
    )
    requests_table.add(make_messages(spark.range(1_000_000), 1))
    requests_table.add(make_messages(spark.range(0, 1_000_000, 10_000), 2))
    assert count_rows_on_disk() == 1_000_100
    assert dict(requests_table.read().groupBy("sent_at").count().collect()) == {
        1: 999_900,
        2: 100,
    }


def test_batch_replay_is_idempotent_before_and_after_compaction(spark, tmp_path):
    def open_totals_table(name):
        path = f"{tmp_path}/{name}"
        return DeliveryTable(
            path, batches[0], lambda df: df.groupBy("part").sum().toDF("part", "n")
        )

    batches = [
        table(spark, SCHEMA, [row]) for row in [(3, "a"), (1, "b"), (2, "a"), (5, "b")]
    ]
    for batch_id in (0, 1, 1, 2, 3):
        open_totals_table("old").put(batches[batch_id], batch_id)
    open_totals_table("old").compact_to(f"{tmp_path}/new")
    open_totals_table("new").put(batches[3], 3)
    assert (
        sorted(values(open_totals_table("old").read()))
        == sorted(values(open_totals_table("new").read()))
        == [("a", 5), ("b", 6)]
    )
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("new/delivery=*")
    ) == ["delivery=2", "delivery=3"]


def test_partition_values_support_arbitrary_strings(spark, tmp_path):
    partition_values = [
        "",
        "007",
        "../../out",
        "a=b/c",
        "50%25",
        "*",
        "{x,y}",
        "Île +",
        "it's: [1]",
    ]
    partitioned_table = PartitionedTable(spark, f"{tmp_path}/table", "part", SCHEMA)
    partitioned_table.replace(table(spark, SCHEMA, enumerate(partition_values)))
    assert partitioned_table.partitions() == set(partition_values)
    assert values(partitioned_table.read().orderBy("n"), "part") == partition_values
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_overwrite_replaces_entire_unpartitioned_table(spark, tmp_path):
    for num_rows in (5, 3, 0):
        assert (
            overwrite_table(spark.range(num_rows), str(tmp_path)).count()
            == pq.read_table(tmp_path).num_rows
            == num_rows
        )


def test_overwrite_rejects_path_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_overwrite_rejects_target_that_is_also_an_input(spark, tmp_path):
    stored_df = overwrite_table(spark.range(3), f"{tmp_path}/a table")
    with pytest.raises(FileExistsError, match="is an input"):
        overwrite_table(stored_df.filter("id > 0"), f"{tmp_path}/a table")
    assert stored_df.count() == 3


def test_csv_report_round_trips_and_overwrites_existing_file(spark, tmp_path):
    path = f"{tmp_path}/new [folder]/report.csv"
    schema = "text string, count bigint, share double"
    rows = [
        ('a, "b"', 2**62, 0.1 + 0.2),
        ("Île – ≥", -1, 1e-7),
        (" two\nlines ", 0, None),
        ("back\\", None, 5.0),
    ]
    reports.write_csv(table(spark, schema, rows * 3), path)
    reports.write_csv(table(spark, schema, rows), path)
    assert values(reports.read_csv(spark, path, schema)) == rows
    with open(path, encoding="utf-8", newline="") as file:
        assert [record["text"] for record in csv.DictReader(file)] == [
            text for text, *_ in rows
        ]


def test_json_report_preserves_nested_fields_and_nulls(spark, tmp_path):
    path = tmp_path / "summary.json"
    report_df = spark.sql(
        "SELECT named_struct('area', double(NULL), 'names', array('é')) AS model"
    )
    reports.write_json(report_df, str(path))
    assert json.loads(path.read_text(encoding="utf-8")) == {
        "model": {"area": None, "names": ["é"]}
    }
    assert (
        reports.read_json(spark, str(path), report_df.schema).collect()
        == report_df.collect()
    )


def test_report_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        reports.write_csv(spark.range(1), str(tmp_path))


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch_table:
        (file,) = write_scratch_table(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()


def test_local_mode_reuses_temp_folder_without_changing_session_config():
    local_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    assert (
        shared_folder(local_session) == shared_folder(local_session)
        and not local_session.conf
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared/cabcast"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
