"""Compaction of streamed layers: readers see every row once at each moment, whatever broke off or was repeated."""

import pytest

from delaylake.plans.workspace import run_folder
from delaylake.sources.layers import BATCHES, current_folders, read_layer
from delaylake.streaming.compacted_layer import CompactedLayer


@pytest.fixture
def layer(spark):
    layer = CompactedLayer(spark, run_folder(spark, "test-layer"))
    for batch in range(6):
        layer._write_batch(spark.range(batch * 100, batch * 100 + 100, 1, 2), batch)
    return layer


def ids(layer):
    return sorted(r[0] for r in read_layer(layer.spark, layer.path).collect())


def layer_folders(layer):
    return current_folders(layer.spark, layer.path)


def test_reader_from_before_a_compaction_finishes_after_it(layer):
    begun = read_layer(layer.spark, layer.path)
    done = layer.compact()
    assert (done.num_events, done.files_before, done.files_after) == (600, 12, 1)
    assert begun.count() == 600 and ids(layer) == list(range(600))
    assert len(layer.replaced_folders()) == 6
    layer.compact()
    assert layer.replaced_folders() == [] and ids(layer) == list(range(600))


def test_repeated_micro_batches_and_broken_attempts_change_nothing(spark, layer):
    spark.range(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{layer.path}/{BATCHES}/0-5-0")
    spark.range(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{layer.path}/{BATCHES}/6-6-0")
    layer._write_batch(spark.range(500, 600), 5)
    assert ids(layer) == list(range(600))
    layer.compact()
    layer._write_batch(spark.range(500, 600), 5)
    layer._write_batch(spark.range(600, 700), 6)
    assert ids(layer) == list(range(700))


def test_file_count_keeps_its_bound_and_full_files_stay(spark, layer):
    for target in (500, 2_000, 5_000):
        done = layer.compact(target)
        size = sum(layer._size(f)[1] for f in layer_folders(layer))
        assert done.files_after <= 1 + size / target and ids(layer) == list(range(600))
    kept = layer_folders(layer)
    assert layer.compact(100).files_after == done.files_after and layer_folders(layer) == kept


def test_folders_of_other_runs_are_named_but_not_removed(spark, layer):
    other = CompactedLayer(spark, layer.path)
    other.compact()
    other.remove_replaced()
    assert len(other.replaced_folders()) == 6 and ids(layer) == list(range(600))


def test_refuses_a_new_checkpoint_over_streamed_rows(spark, layer, tmp_path):
    stream = spark.readStream.format("rate").load()
    with pytest.raises(ValueError, match="checkpoint"):
        layer.append(stream, str(tmp_path / "new"))


def test_empty_layer(spark):
    done = CompactedLayer(spark, run_folder(spark, "test-empty-layer")).compact()
    assert (done.num_events, done.files_before, done.files_after) == (0, 0, 0)
