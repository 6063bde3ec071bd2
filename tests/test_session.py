"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

import os

from tendero.session import checkpoint_root, ensure_checkpoint_dir, fresh_work_path, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root and root == ensure_checkpoint_dir(spark)
    assert work_path(spark, "a", "b") == os.path.join(root, "a", "b")
    first, second = fresh_work_path(spark, "job"), fresh_work_path(spark, "job")
    assert first != second and first.startswith(os.path.join(root, "job-"))
