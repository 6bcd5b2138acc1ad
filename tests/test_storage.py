from unittest.mock import Mock

import pytest

from riskframe.storage import VersionedFolder, read_json, get_shared_folder, write_json


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session(None))


def test_failed_save_keeps_previous_version_as_latest(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    with pytest.raises(FileNotFoundError):
        folder.latest()

    def save_version(number, fail=False):
        with folder.new_version() as version_dir:
            write_json(spark, f"{version_dir}/content.json", {"number": number})
            if fail:
                raise InterruptedError

    save_version(1)
    with pytest.raises(InterruptedError):
        save_version(2, fail=True)
    assert read_json(spark, f"{folder.latest()}/content.json") == {"number": 1}
    save_version(3)
    assert read_json(spark, f"{folder.latest()}/content.json") == {"number": 3}
    assert unrelated_file.read_text() == "kept"
