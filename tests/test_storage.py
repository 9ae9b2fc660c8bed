from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fraudloom.schemas import INT, with_batch_date, schema
from fraudloom.session import run_concurrently
from fraudloom.storage.files import VersionedDocument
from fraudloom.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from fraudloom.storage.table import Table
from tests.support.rows import to_multiset, day, make_df

NUMBERS_SCHEMA = with_batch_date(schema(n=INT))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Table(spark, f"{tmp_path}/numbers", NUMBERS_SCHEMA, "batch_date")


def test_replace_overwrites_or_clears_only_target_partitions(spark, reopen):
    assert reopen().read().isEmpty()
    reopen().replace(make_df(spark, [(n, day(n)) for n in range(3)], NUMBERS_SCHEMA))
    reopen().replace(
        make_df(spark, [(9, day(1))], NUMBERS_SCHEMA),
        [day(0), day(1)],
        batches=[day(0)],
    )
    assert to_multiset(reopen().read()) == to_multiset([(9, day(1)), (2, day(2))])
    assert to_multiset(reopen().read([day(2)])) == to_multiset([(2, day(2))])
    assert (reopen().partitions, reopen().batches) == ([day(1), day(2)], [day(0)])


def test_overwriting_table_from_itself_keeps_previous_snapshot_readable(spark, reopen):
    table = reopen()
    table.replace(make_df(spark, [(1, day(0))], NUMBERS_SCHEMA))
    previous_df = table.read()
    table.replace(previous_df.withColumn("n", F.col("n") + 1))
    assert (previous_df.first().n, table.read().first().n) == (1, 2)
    (unused_dir,) = table.unused_folders()
    assert unused_dir in previous_df.inputFiles()[0]


def test_append_with_same_load_id_replaces_previous_attempt(spark, reopen):
    for n, load_id in [(1, 1), (2, 2), (3, 2)]:
        reopen().append(make_df(spark, [(n, day(0))], NUMBERS_SCHEMA), load_id)
    assert to_multiset(reopen().read()) == to_multiset([(1, day(0)), (3, day(0))])
    assert (
        to_multiset(reopen().read_without(2))
        == to_multiset(reopen().read_load(1))
        == to_multiset([(1, day(0))])
    )


def test_replace_rejects_rows_outside_target_partitions_without_committing(
    spark, reopen
):
    with pytest.raises(ValueError, match="outside"):
        reopen().replace(
            make_df(spark, [(1, day(0)), (2, day(1))], NUMBERS_SCHEMA), [day(0)]
        )
    assert reopen().read().isEmpty()


def test_second_writer_fails_on_commit_conflict(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace(make_df(spark, [(1, day(0))], NUMBERS_SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_df(spark, [(2, day(0))], NUMBERS_SCHEMA))
    assert reopen().read().first().n == 1


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    outer_file = write_scratch_file()
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, [write_scratch_file])
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert (
        checkpoint_dir in outer_file.parents and checkpoint_dir in scoped_file.parents
    )


def test_document_reopens_at_latest_version(spark, tmp_path):
    for version in range(10):
        document = VersionedDocument(spark, str(tmp_path))
        assert (document.version, document.content.get("n", 0)) == (version, version)
        document.save({"n": version + 1})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
