from pathlib import Path
from types import SimpleNamespace

import pytest

from homemarket.session import run_concurrently
from homemarket.sources import scratch


def stub_session_without_scratch_dir(master: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(stub_session_without_scratch_dir(master))


def test_local_session_creates_default_checkpoint_dir():
    assert Path(
        scratch.ensure_checkpoint_folder(stub_session_without_scratch_dir("local[2]"))
    ).is_dir()


def test_temporary_scratch_removes_only_dirs_created_in_its_scope(spark):
    def create_scratch_dir() -> Path:
        path = Path(scratch.scratch_folder(spark, "test"))
        path.mkdir(parents=True)
        return path

    unscoped_dir = create_scratch_dir()
    with scratch.temporary_scratch():
        thread_dir = run_concurrently(spark, {"folder": create_scratch_dir})["folder"]
        with scratch.temporary_scratch():
            nested_dir = create_scratch_dir()
        assert thread_dir.exists() and not nested_dir.exists()
    assert unscoped_dir.exists() and not thread_dir.exists()


def test_scratch_table_replace_deletes_previous_version(spark):
    table = scratch.ScratchTable()
    first_df = table.replace(spark.range(3).coalesce(1))
    (first_file,) = first_df.inputFiles()
    assert table.replace(first_df.filter("id > 0")).count() == 2
    assert not Path(first_file.removeprefix("file://")).exists()
