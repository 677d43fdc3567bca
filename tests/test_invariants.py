"""Laws across layers: conservation of rows, replace and append dispositions."""

from pyspark.sql import functions as F

from nodal.operators import marts, staging
from nodal.sources.tables import landed_rows


def test_rows_are_conserved_across_layers(spark, data_dir):
    land = landed_rows(spark, f"{data_dir}/sf0.01")
    stg = staging.stage_prices(land)
    hourly = marts.hourly_by_location(stg)
    daily = marts.daily_rollup(hourly)
    n = land.count()
    assert stg.count() == n
    assert hourly.agg(F.sum("row_count")).first()[0] == n
    assert daily.agg(F.sum("source_rows_included")).first()[0] == n
