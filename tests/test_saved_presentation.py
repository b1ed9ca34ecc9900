"""The jobs of the presentation tables save what they compute."""

import pytest

from gridline.jobs import reports
from gridline.jobs.common import Inputs
from gridline.plans import presentation
from tests.util import rows_of


@pytest.mark.parametrize("name, partition", [("race_results", "race_id"), ("driver_standings", "race_year"),
                                             ("constructor_standings", "race_year"), ("calculated_race_results", "race_year")])
def test_saved_table_holds_the_replayed_rows(spark, data_dir, name, partition):
    spark.conf.set("spark.gridline.clock", "2024-05-01 00:00:00")
    try:
        root = f"{data_dir}/sf0.001"
        saved = getattr(reports, name)(spark, root)
        i = Inputs(spark, root)
        assert rows_of(saved) == rows_of(getattr(presentation, name)(i.landing, None, i.source, i.now))
        assert saved.inputFiles() and all(f"/{partition}=" in file for file in saved.inputFiles())
    finally:
        spark.conf.unset("spark.gridline.clock")
