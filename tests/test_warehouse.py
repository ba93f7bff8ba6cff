"""The star schema: all events once, one lasting key per value."""

from collections import Counter

import pytest

from playlytics.plans import warehouse
from playlytics.plans.jobs import fresh_database
from playlytics.session import run_folder
from playlytics.sources import read_raw_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_described_facts_are_the_events(spark, folder):
    path = f"{data_root()}/{folder}"
    facts = warehouse.warehouse_star_schema(spark, path)
    keys = [f"{name}_key" for name in warehouse.DIMENSIONS]
    assert_same_rows(facts.drop(*keys), duck_for(path), warehouse.DESCRIBED_FACTS_SQL)
    for name, column in warehouse.DIMENSIONS.items():
        pairs = facts.select(f"{name}_key", column).distinct().collect()
        assert len({key for key, _ in pairs}) == len({value for _, value in pairs}) == len(pairs)
        assert None not in {key for key, _ in pairs}


def test_later_and_repeated_loads_keep_keys(spark, odd):
    events, catalog = (read_raw_table(spark, odd, name) for name in ("player_events", "title_catalog"))
    early = events.where("ingest_day < 20 AND ingest_month = 1")
    database = fresh_database(spark, run_folder(spark, "warehouse-test"))

    def keys():
        return {name: dict(map(tuple, spark.table(f"{database}.{name}_keys").select(column, f"{name}_key").collect()))
                for name, column in warehouse.DIMENSIONS.items()}

    warehouse.load(early, catalog, database)
    first = keys()
    warehouse.load(events.exceptAll(early), catalog, database)
    second, facts = keys(), Counter(spark_rows(warehouse.described_facts(spark, database)))
    assert all(first[name].items() <= second[name].items() for name in first) and first != second
    warehouse.load(early, catalog, database)
    assert keys() == second and Counter(spark_rows(warehouse.described_facts(spark, database))) == facts
