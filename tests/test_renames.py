"""Current names in the presentation tables."""

from pyspark.sql import functions as F

from pitlane.operators.tables import Layers
from pitlane.plans.pipeline import PRESENTATION_TABLES, Pipeline
from pitlane.sources.raw import DATASETS, RawDrops
from tests.test_pipeline import _data
from tests.util import spark_rows


def _named(raw_dir: str, spark, folder: str, team_name) -> RawDrops:
    """The raw tables with ``team_name`` for the constructors' names."""
    for dataset in DATASETS:
        rows = spark.read.parquet(f"{raw_dir}/{dataset}.parquet")
        (rows.withColumn("name", team_name) if dataset == "constructors" else rows).write.parquet(f"{folder}/{dataset}.parquet")
    return RawDrops(spark, folder)


def test_tables_equal_a_replay_under_the_current_names(spark, small, tmp_path):
    """Teams are renamed from the third drop on; a merged store and a second run give the same."""
    drops = RawDrops(spark, small).drop_dates()
    new = F.concat(F.lit("New "), F.col("constructorId").cast("string"))
    late = F.when(F.col("file_date") >= drops[2], new).otherwise(F.col("name"))
    renamed = Pipeline(spark, _named(small, spark, f"{tmp_path}/renamed", late), Layers.fresh(spark, "renamed"))
    expected = Pipeline(spark, _named(small, spark, f"{tmp_path}/new", new), Layers.fresh(spark, "new"))
    renamed.replay(drops[:3])
    expected.replay(drops[:3])
    expected.carry_renames()  # for drivers, whose names the drops may change too
    renamed.merge_loads()
    for _ in range(2):
        renamed.carry_renames()
        for t in PRESENTATION_TABLES:
            assert spark_rows(_data(renamed.table(t))) == spark_rows(_data(expected.table(t))), t
    for pipe in (renamed, expected):
        pipe.load_drop(drops[3])
    assert spark_rows(renamed.table("constructor_standings")) == spark_rows(expected.table("constructor_standings"))
