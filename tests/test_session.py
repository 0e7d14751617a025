import pytest

from deskpulse.session import fresh_path, work_root


class _Conf:
    def __init__(self, root):
        self.root = root

    def get(self, key, default=None):
        return self.root if key == "spark.checkpoint.dir" and self.root else default


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """Stands in for a session, since a running one cannot lose its setting."""

    def __init__(self, root=None, folder=None):
        self.conf = _Conf(root)
        self.sparkContext = _Context(folder)


def test_setting_names_the_work_area():
    session = _Session(root="/shared/work")
    assert work_root(session) == "/shared/work"
    assert session.sparkContext.getCheckpointDir() == "/shared/work"


def test_folder_set_on_the_context_is_used():
    assert work_root(_Session(folder="/shared/other")) == "/shared/other"


def test_missing_setting_is_a_clear_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(_Session())


def test_paths_are_fresh(spark):
    assert fresh_path(spark, "t") != fresh_path(spark, "t")
