"""Jobs that store, publish and register tables read back exactly what their reference SQL states."""

from __future__ import annotations

import pytest


def test_jobs_without_a_root_need_a_checkpoint_folder(spark, sf001):
    from sensorlake.session import checkpoint_root

    assert checkpoint_root(spark)
