"""The nightly run: its laws, and going on after a stop."""

import re
import tempfile

import pytest
from ledgerspark.sources.sinks import StagedRun

FIGURES = ["person", "transactions", "net", "first_date", "last_date"]


def figures(df):
    return sorted(map(str, df.select(*FIGURES).collect()))


def test_run_goes_on_after_its_last_finished_stage(spark):
    folder, built = tempfile.mkdtemp(prefix="night-"), []

    def stage(name, fail=False):
        def build():
            built.append(name)
            if fail:
                raise RuntimeError("made up for the test")
            return spark.range(3)
        return StagedRun(spark, folder).table(name, build)

    assert stage("one").count() == 3
    try:
        stage("two", fail=True)
    except RuntimeError:
        pass
    assert stage("one").count() == stage("two").count() == stage("two").count() == 3
    assert built == ["one", "two", "two"]
