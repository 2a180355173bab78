"""What threads of one session share."""

import time
from types import SimpleNamespace

from statloom import session


def test_threads_that_start_together_ship_the_package_once(monkeypatch):
    added = []
    context = SimpleNamespace(_jsc=object(), defaultParallelism=8, addPyFile=lambda path: (time.sleep(0.2), added.append(path)))
    monkeypatch.setattr(session, "_SHIPPED", set())
    spark = SimpleNamespace(sparkContext=context)
    session.in_threads(spark, lambda _: session.ship_package(spark), range(8))
    assert len(added) == 1
