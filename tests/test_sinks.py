"""Catalog tables and views."""

from nodal.sinks.tables import publish_view, save_table
from nodal.sources.tables import catalog_table
from tests.helpers import landed


def test_catalog_table_replace_and_append(spark):
    rows = landed(spark, [{}, {"location_name": "B"}])
    save_table(rows, "landing_test_table", "replace")
    save_table(rows, "landing_test_table", "append")
    assert catalog_table(spark, "landing_test_table").count() == 4
    save_table(rows, "landing_test_table", "replace")
    assert catalog_table(spark, "landing_test_table").count() == 2
    view = publish_view(rows.where("location_name = 'B'"), "landing_test_view")
    assert view.count() == 1 and spark.table("landing_test_view").count() == 1
